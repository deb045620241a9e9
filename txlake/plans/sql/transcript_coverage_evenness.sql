-- uses: annotated_positions, transcript_positions
WITH depths AS (
    SELECT sample_id, species, chrom, position, count(*) AS n
    FROM annotated_positions WHERE is_main AND flag & 512 = 0 GROUP BY ALL
), figures AS (
    SELECT sample_id, transcript_id, length, sum(n) / length AS mean_depth, max(n) AS max_depth,
           100 * count(n) / length AS covered_pct, stddev_pop(coalesce(n, 0)) / mean_depth AS cv
    FROM (SELECT DISTINCT sample_id, transcript_id FROM depths JOIN transcript_positions USING (species, chrom, position))
    JOIN transcript_positions USING (transcript_id)
    LEFT JOIN depths USING (sample_id, species, chrom, position)
    GROUP BY sample_id, transcript_id, length
), taken AS (
    SELECT * FROM figures WHERE length >= 500
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY mean_depth DESC, transcript_id) <= 1000
)
SELECT * FROM figures LEFT JOIN (SELECT sample_id, median(cv) AS sample_median_cv FROM taken GROUP BY ALL) USING (sample_id)
