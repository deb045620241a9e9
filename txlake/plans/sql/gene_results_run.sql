-- uses: transcript_models, gene_attributes
WITH RECURSIVE lengths AS MATERIALIZED (
    SELECT sample_id, transcript_id, gene_id, species, length, greatest(length - mean_span + 1, 1) AS effective
    FROM (SELECT sample_id, coalesce(avg(span), 1) AS mean_span
          FROM (SELECT sample_id, min(fragment_length) AS span FROM transcript_hits GROUP BY sample_id, fragment_id)
          GROUP BY sample_id), transcript_models
), hits AS (
    SELECT 0 AS step, sample_id, fragment_id, transcript_id, effective, 20 * (min(pos) - 1) // length + 1 AS bin,
           1::DOUBLE AS n, 1::DOUBLE AS weight
    FROM transcript_hits JOIN lengths USING (sample_id, transcript_id)
    WHERE pos BETWEEN 1 AND length
    GROUP BY sample_id, fragment_id, transcript_id, length, effective
    UNION ALL
    SELECT step + 1, sample_id, fragment_id, transcript_id, effective, bin,
           sum(share) OVER (PARTITION BY sample_id, transcript_id), sum(share) OVER (PARTITION BY sample_id, bin)
    FROM (SELECT *, pull / sum(pull) OVER (PARTITION BY sample_id, fragment_id) AS share
          FROM (SELECT *, n * weight / effective AS pull FROM hits WHERE step < 20))
), counts AS (
    SELECT sample_id, transcript_id, if(max(n) < 1e-6, 0, max(n)) AS n FROM hits WHERE step = 20
    GROUP BY sample_id, transcript_id
), isoforms AS (
    SELECT sample_id, gene_id, effective, coalesce(n, 0) AS fragments,
           1e6 * coalesce(n, 0) / effective / sum(n / effective) OVER (PARTITION BY sample_id) AS per_million
    FROM lengths LEFT JOIN counts USING (sample_id, transcript_id)
    QUALIFY count(n) OVER (PARTITION BY sample_id, species) > 0
)
SELECT sample_id, row_number() OVER (PARTITION BY sample_id ORDER BY i.gene_id) AS row_no,
       coalesce(i.gene_id || '_' || gene_name, i.gene_id) AS gene_id,
       if(sum(per_million) > 0, sum(per_million * effective) / sum(per_million), avg(effective)) AS effective_length,
       sum(fragments) AS expected_count, sum(per_million) AS tpm
FROM isoforms i JOIN gene_attributes g ON g.gene_id = i.gene_id
GROUP BY sample_id, i.gene_id, gene_name
