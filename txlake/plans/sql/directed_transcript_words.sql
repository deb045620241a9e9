-- uses: transcript_sequences
SELECT DISTINCT species, transcript_id, word, reverse(translate(word, 'ACGT', 'TGCA')) AS opposite
FROM (SELECT species, transcript_id, sequence[start:start + 30] AS word
      FROM (SELECT *, unnest(generate_series(1, length(sequence) - 30)) AS start FROM transcript_sequences))
WHERE regexp_full_match(word, '[ACGT]+')
