-- uses: expression_by_symbol
WITH RECURSIVE symbols AS (
    SELECT DISTINCT unnest([gene_a, gene_b]) AS symbol FROM forest_nodes
), samples AS (
    SELECT sample_id, (SELECT count(symbol) FROM symbols) - count(symbol) AS n_missing_symbols
    FROM (SELECT DISTINCT sample_id FROM gene_results)
    LEFT JOIN (SELECT * FROM expression_by_symbol SEMI JOIN symbols USING (symbol)) USING (sample_id)
    GROUP BY sample_id
), roots AS (
    SELECT tree, min(node) AS node FROM forest_nodes GROUP BY tree
), walk AS (
    SELECT sample_id, unnest((SELECT list(roots) FROM roots), recursive := true) FROM samples WHERE n_missing_symbols = 0
    UNION ALL
    SELECT w.sample_id, tree, if(a.tpm > b.tpm, right_node, left_node)
    FROM walk w JOIN forest_nodes USING (tree, node)
    JOIN expression_by_symbol a ON a.sample_id = w.sample_id AND a.symbol = gene_a
    JOIN expression_by_symbol b ON b.sample_id = w.sample_id AND b.symbol = gene_b
    WHERE probs IS NULL
), means AS (
    SELECT sample_id, class_no, avg(probs[class_no]) AS probability, n_missing_symbols
    FROM (SELECT *, unnest(generate_series(1, 7)) AS class_no FROM samples)
    LEFT JOIN (SELECT sample_id, probs FROM walk JOIN forest_nodes USING (tree, node) WHERE probs IS NOT NULL)
        USING (sample_id)
    GROUP BY ALL
)
SELECT sample_id, ['UroA', 'UroB', 'UroC', 'GU', 'Basal', 'Mes', 'ScNE'][class_no] AS class_name, probability,
       probability IS NOT NULL AND row_number() OVER (PARTITION BY sample_id ORDER BY probability DESC, class_no) = 1
           AS predicted,
       n_missing_symbols
FROM means
