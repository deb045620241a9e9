-- uses: annotated_positions, position_classes, aligned_samples
WITH records AS (
    SELECT aln_id, sample_id, CASE WHEN bool_or(class IN ('coding', 'utr')) THEN 'exonic'
                                   WHEN bool_or(class = 'intronic') THEN 'intronic' ELSE 'intergenic' END AS origin
    FROM annotated_positions LEFT JOIN position_classes USING (species, chrom, position)
    GROUP BY ALL
), counted AS (
    SELECT sample_id, coalesce(origin, 'intergenic') AS origin
    FROM alignment_records LEFT JOIN records USING (aln_id, sample_id) WHERE is_main AND NOT multi
)
SELECT sample_id, count(*) FILTER (origin = 'exonic') AS n_exonic, count(*) FILTER (origin = 'intronic') AS n_intronic,
       count(*) FILTER (origin = 'intergenic') AS n_intergenic, avg(100 * (origin = 'exonic')::INT) AS exonic_pct
FROM aligned_samples LEFT JOIN counted USING (sample_id)
GROUP BY sample_id
