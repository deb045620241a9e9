-- uses: transcript_models
WITH RECURSIVE hits AS MATERIALIZED (
    SELECT DISTINCT sample_id, fragment_id, transcript_id, length
    FROM transcript_hits JOIN transcript_models USING (transcript_id)
), counts AS (
    SELECT DISTINCT 0 AS step, sample_id, transcript_id, 1::DOUBLE AS n FROM hits
    UNION ALL
    SELECT step + 1, sample_id, transcript_id, sum(share)
    FROM (SELECT *, n / length / sum(n / length) OVER (PARTITION BY sample_id, fragment_id) AS share
          FROM counts JOIN hits USING (sample_id, transcript_id) WHERE step < 20)
    GROUP BY step, sample_id, transcript_id
)
SELECT sample_id, transcript_id, gene_id, length, n AS expected_count,
       1e6 * n / length / sum(n / length) OVER (PARTITION BY sample_id) AS tpm
FROM counts JOIN transcript_models USING (transcript_id)
WHERE step = 20
