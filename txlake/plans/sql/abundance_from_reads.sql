-- uses: read_transcript_mapping, transcript_models
WITH RECURSIVE hits AS (
    SELECT 0 AS step, sample_id, read_name, transcript_id, gene_id, length, 1::DOUBLE AS n
    FROM read_transcript_mapping JOIN transcript_models USING (transcript_id)
    UNION ALL
    SELECT step + 1, sample_id, read_name, transcript_id, gene_id, length,
           sum(share) OVER (PARTITION BY sample_id, transcript_id)
    FROM (SELECT *, n / length / sum(n / length) OVER (PARTITION BY sample_id, read_name) AS share
          FROM hits WHERE step < 20)
)
SELECT *, 1e6 * expected_count / length / sum(expected_count / length) OVER (PARTITION BY sample_id) AS tpm
FROM (SELECT sample_id, transcript_id, gene_id, length, max(n) AS expected_count FROM hits WHERE step = 20 GROUP BY ALL)
