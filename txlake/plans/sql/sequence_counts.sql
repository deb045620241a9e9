-- uses: sound_reads
SELECT *, sum(n) OVER file AS file_reads, count(*) OVER file AS file_sequences
FROM (SELECT sample_id, mate, upper(seq) AS sequence, count(*) AS n FROM sound_reads GROUP BY ALL)
WINDOW file AS (PARTITION BY sample_id, mate)
