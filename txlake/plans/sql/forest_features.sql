-- uses: expression_by_symbol
WITH features AS (
    SELECT DISTINCT feature, gene_a, gene_b FROM forest_nodes WHERE feature || gene_a || gene_b IS NOT NULL
)
SELECT s.sample_id, feature, gene_a, gene_b, a.tpm > b.tpm AS value
FROM (SELECT *, unnest((SELECT list(features) FROM features), recursive := true)
      FROM (SELECT DISTINCT sample_id FROM gene_results)) s
LEFT JOIN expression_by_symbol a ON a.sample_id = s.sample_id AND a.symbol = gene_a
LEFT JOIN expression_by_symbol b ON b.sample_id = s.sample_id AND b.symbol = gene_b
