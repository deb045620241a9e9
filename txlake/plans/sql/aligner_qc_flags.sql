-- uses: aligner_log_entries
WITH texts AS (
    SELECT path, project_id, sample_id, [
        arg_min(value, line_no) FILTER (contains(label, 'Uniquely mapped reads number')),
        arg_min(value[:4], line_no) FILTER (contains(label, 'Uniquely mapped reads %')),
        arg_min(value[:4], line_no) FILTER (contains(label, '% of reads mapped to multiple loci')),
        arg_min(value[:4], line_no) FILTER (contains(label, 'Mismatch rate per base, %'))] AS texts
    FROM aligner_logs LEFT JOIN aligner_log_entries USING (path, project_id, sample_id)
    GROUP BY ALL
), tests AS (
    SELECT *, list_transform(texts, lambda t: try_cast(regexp_extract(t, '^\d+(\.\d*)?$') AS DOUBLE)) AS v,
           [v[1] < 20000000, v[2] < 80, v[3] > 10, v[4] > 3] AS failed
    FROM texts
)
SELECT path, project_id, sample_id,
       failed[1] AS low_depth, failed[2] AS low_unique, failed[3] AS high_multi, failed[4] AS high_mismatch,
       len(list_filter(failed, lambda f: f))::INT AS n_failed, (4 - list_count(failed))::INT AS n_unknown
FROM tests
