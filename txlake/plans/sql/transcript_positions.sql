-- uses: gtf_exons
SELECT *, count(*) OVER (PARTITION BY transcript_id) AS length,
       row_number() OVER (PARTITION BY transcript_id ORDER BY if(strand = '+', position, -position)) AS base_no
FROM (SELECT DISTINCT transcript_id, gene_id, species, chrom, strand,
             unnest(generate_series(start_pos, end_pos)) AS position
      FROM gtf_exons)
