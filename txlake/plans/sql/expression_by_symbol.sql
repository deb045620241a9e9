SELECT sample_id, replace(split_part(gene_id, '_', 2), '-', '_') AS symbol, row_no, tpm
FROM gene_results
WHERE symbol <> ''
QUALIFY row_number() OVER (PARTITION BY sample_id, symbol ORDER BY row_no) = 1
