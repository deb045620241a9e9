-- uses: annotated_positions, transcript_positions
WITH covered AS (
    SELECT sample_id, transcript_id, count(*) / length AS level,
           count(*) FILTER (base_no <= 100) / 100 AS five_prime, count(*) FILTER (base_no > length - 100) / 100 AS three_prime
    FROM annotated_positions JOIN transcript_positions USING (species, chrom, position)
    WHERE is_main AND flag & 512 = 0 AND length >= 500
    GROUP BY sample_id, transcript_id, length
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY level DESC, transcript_id) <= 1000
)
SELECT sample_id, count(*)::INT AS n_transcripts,
       median(five_prime / level) AS five_prime_bias, median(three_prime / level) AS three_prime_bias
FROM covered
GROUP BY sample_id
