-- uses: aligner_log_entries
WITH measures(measure, name, guideline, source) AS (VALUES
    ('rin', 'RIN', '>6', NULL),
    ('dv200', 'DV200', '>50', NULL),
    ('unique_millions', 'Unikt inpassade läsningar (M)', '>20', 'Uniquely mapped reads number'),
    ('unique_share', 'Unikt inpassade läsningar (%)', '>80%', 'Uniquely mapped reads %'),
    ('multi_share', 'Multiinpassade läsningar (%)', '<10%', '% of reads mapped to multiple loci'),
    ('mismatch_share', 'Missmatchratio per bas (%)', '< 3%', 'Mismatch rate per base, %'),
    ('annotated_splices', 'Kanoniska splitsningar (n)', 'NA', 'Number of splices: Annotated'),
    ('noncanonical_splices', 'Icke-kanoniska splitsningar (n)', 'NA', 'Number of splices: Non-canonical')
), shown AS (
    SELECT path, measure, sample_id, name, guideline,
           CASE measure WHEN 'rin' THEN coalesce(rin, 'Ej tillgänglig')
                        WHEN 'dv200' THEN coalesce(dv200, 'Ej tillgänglig')
                        ELSE (SELECT arg_min(value, line_no) FROM aligner_log_entries e
                              WHERE e.path = g.path AND contains(label, source)) END AS shown
    FROM (SELECT path, sample_id, unnest((SELECT list(measure) FROM measures)) AS measure FROM aligner_logs) g
    JOIN measures USING (measure) LEFT JOIN libraries USING (sample_id)
)
SELECT *, try_cast(regexp_extract(shown, '^(\d+(\.\d+)?)%?$', 1) AS DOUBLE)
          / if(measure = 'unique_millions', 1e6, 1) AS number
FROM shown
