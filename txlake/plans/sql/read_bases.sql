-- uses: sound_reads
SELECT read_no, sample_id, mate, read_name, position::INT AS position,
       upper(seq[position]) AS base, ascii(qual[position]) - 33 AS quality
FROM (SELECT *, unnest(generate_series(1, length(seq))) AS position
      FROM (SELECT *, row_number() OVER () AS read_no FROM sound_reads))
