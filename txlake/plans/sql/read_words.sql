-- uses: drawn_reads
SELECT DISTINCT sample_id, mate, read_name, draw_no, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS word
FROM (SELECT *, upper(seq[start:start + 30]) AS word
      FROM (SELECT *, unnest(generate_series(1, length(seq) - 30)) AS start FROM drawn_reads))
WHERE regexp_full_match(word, '[ACGT]+')
