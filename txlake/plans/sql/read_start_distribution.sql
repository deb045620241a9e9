-- uses: transcript_models
WITH RECURSIVE hits AS (
    SELECT 0 AS step, sample_id, fragment_id, transcript_id, length, 20 * (min(pos) - 1) // length + 1 AS bin,
           1::DOUBLE AS n, 1::DOUBLE AS weight
    FROM transcript_hits JOIN transcript_models USING (transcript_id)
    WHERE pos BETWEEN 1 AND length
    GROUP BY sample_id, fragment_id, transcript_id, length
    UNION ALL
    SELECT step + 1, sample_id, fragment_id, transcript_id, length, bin,
           sum(share) OVER (PARTITION BY sample_id, transcript_id), sum(share) OVER (PARTITION BY sample_id, bin)
    FROM (SELECT *, n * weight / length / sum(n * weight / length) OVER (PARTITION BY sample_id, fragment_id) AS share
          FROM hits WHERE step < 10)
), weights AS (
    SELECT sample_id, bin, max(weight) AS weight FROM hits WHERE step = 10 GROUP BY ALL
)
SELECT sample_id, bin::INT AS bin, coalesce(weight, 0) / sum(weight) OVER (PARTITION BY sample_id) AS probability
FROM (SELECT *, unnest(generate_series(1, 20)) AS bin FROM (SELECT DISTINCT sample_id FROM weights))
LEFT JOIN weights USING (sample_id, bin)
