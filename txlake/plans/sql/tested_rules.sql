-- uses: expression_by_symbol
SELECT s.sample_id, r.*, a.tpm AS tpm_a, b.tpm AS tpm_b, a.tpm IS NOT NULL AND b.tpm IS NOT NULL AS kept
FROM (SELECT *, unnest((SELECT list(rule_id) FROM pair_rules)) AS rule_id
      FROM (SELECT DISTINCT sample_id FROM gene_results)) s
JOIN pair_rules r USING (rule_id)
LEFT JOIN expression_by_symbol a ON a.sample_id = s.sample_id AND a.symbol = gene_a
LEFT JOIN expression_by_symbol b ON b.sample_id = s.sample_id AND b.symbol = gene_b
