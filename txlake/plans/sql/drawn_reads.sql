-- uses: sound_reads
SELECT sample_id, mate, read_name,
       row_number() OVER (PARTITION BY sample_id, mate ORDER BY md5(read_name), read_name)::INT AS draw_no, seq, qual
FROM (SELECT DISTINCT sample_id, mate, read_name, seq, qual FROM sound_reads)
