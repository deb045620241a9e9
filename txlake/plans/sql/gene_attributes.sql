-- uses: gtf_exons
SELECT gene_id, species, gene_name, gene_type FROM gtf_exons QUALIFY line_no = min(line_no) OVER (PARTITION BY gene_id)
