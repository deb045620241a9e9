-- uses: read_words, annotated_samples, transcript_sequences
WITH transcript_words AS (
    SELECT DISTINCT species, transcript_id, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS word
    FROM (SELECT species, transcript_id, sequence[start:start + 30] AS word
          FROM (SELECT *, unnest(generate_series(1, length(sequence) - 30)) AS start FROM transcript_sequences))
), fragment_words AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id, read_name)::INT AS n_words
    FROM (SELECT DISTINCT sample_id, read_name, word FROM read_words)
)
SELECT sample_id, read_name, transcript_id, n_words, count(*)::INT AS n_shared
FROM fragment_words JOIN annotated_samples USING (sample_id) JOIN transcript_words USING (species, word)
GROUP BY sample_id, read_name, transcript_id, n_words
QUALIFY n_shared = max(n_shared) OVER (PARTITION BY sample_id, read_name)
