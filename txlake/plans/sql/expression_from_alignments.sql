-- uses: gene_count_matrix
SELECT sample_id, gene_id, n, n / (length / 1e3) / (sum(n) OVER library / 1e6) AS fpkm,
       1e6 * n / length / sum(n / length) OVER library AS tpm
FROM gene_count_matrix
WHERE n > 0
WINDOW library AS (PARTITION BY sample_id)
