-- uses: model_scores
SELECT sample_id,
       max(value) FILTER (classifier = 'Uro') AS uro, max(value) FILTER (classifier = 'GU') AS gu,
       max(value) FILTER (classifier = 'Basal') AS basal, max(value) FILTER (classifier = 'Mes') AS mes,
       max(value) FILTER (classifier = 'ScNE') AS scne, max(value) FILTER (classifier = 'UroA') AS uro_a,
       max(value) FILTER (classifier = 'UroB') AS uro_b, max(value) FILTER (classifier = 'UroC') AS uro_c,
       max(value) FILTER (classifier = 'Grade') AS grade
FROM (SELECT DISTINCT sample_id FROM gene_results) LEFT JOIN model_scores USING (sample_id)
GROUP BY sample_id
