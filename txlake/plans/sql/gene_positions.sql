-- uses: gtf_exons
SELECT DISTINCT gene_id, species, chrom, strand, unnest(generate_series(start_pos, end_pos)) AS position FROM gtf_exons
