-- uses: read_transcript_mapping, directed_transcript_words, transcript_models, sound_reads
WITH RECURSIVE hit_words AS MATERIALIZED (
    SELECT DISTINCT sample_id, read_name, transcript_id, bases[start:start + 30] AS word
    FROM (SELECT *, unnest(generate_series(1, length(bases) - 30)) AS start
          FROM (SELECT sample_id, read_name, transcript_id,
                       if(mate = 1, upper(seq), reverse(translate(upper(seq), 'ACGT', 'TGCA'))) AS bases
                FROM sound_reads JOIN read_transcript_mapping USING (sample_id, read_name)))
), directed AS MATERIALIZED (
    SELECT sample_id, read_name, transcript_id, sum(vote) < 0 AS antisense
    FROM hit_words
    JOIN (SELECT transcript_id, word, 1 AS vote FROM directed_transcript_words
          UNION ALL SELECT transcript_id, opposite, -1 FROM directed_transcript_words) USING (transcript_id, word)
    GROUP BY sample_id, read_name, transcript_id
), types AS MATERIALIZED (
    SELECT sample_id, 100 * count(*) FILTER (NOT highest) / nullif(count(*) FILTER (lowest = highest), 0) AS sense_pct,
           CASE WHEN sense_pct < 30 THEN 'reverse' WHEN sense_pct >= 70 THEN 'forward'
                WHEN sense_pct IS NOT NULL THEN 'none' END AS library_type
    FROM (SELECT sample_id, read_name, min(antisense) AS lowest, max(antisense) AS highest FROM directed GROUP BY ALL)
    GROUP BY sample_id
), hits AS (
    SELECT 0 AS step, sample_id, read_name, transcript_id, gene_id, length, library_type, 1::DOUBLE AS n
    FROM directed JOIN types USING (sample_id) JOIN transcript_models USING (transcript_id)
    WHERE library_type IS DISTINCT FROM if(antisense, 'forward', 'reverse')
    UNION ALL
    SELECT step + 1, sample_id, read_name, transcript_id, gene_id, length, library_type,
           sum(share) OVER (PARTITION BY sample_id, transcript_id)
    FROM (SELECT *, n / length / sum(n / length) OVER (PARTITION BY sample_id, read_name) AS share
          FROM hits WHERE step < 20)
)
SELECT *, 1e6 * expected_count / length / sum(expected_count / length) OVER (PARTITION BY sample_id) AS tpm
FROM (SELECT sample_id, transcript_id, gene_id, length, library_type, count(*) AS n_fragments, max(n) AS expected_count
      FROM hits WHERE step = 20 GROUP BY ALL)
