-- uses: gene_abundance
SELECT sample_id, row_no, gene_id, tpm, 'kept' AS expression_source FROM gene_results
UNION ALL
SELECT sample_id, row_no, row_name, round(tpm, 2), 'computed' FROM gene_abundance ANTI JOIN gene_results USING (sample_id)
