-- uses: pair_scores, display_names
WITH best AS (
    SELECT sample_id, first(classifier ORDER BY value DESC, model_no) FILTER (model_no <= 5) AS main_class,
           max(value) FILTER (model_no <= 5) AS main_score,
           if(main_class = 'Uro', first(classifier ORDER BY value DESC, model_no) FILTER (model_no > 5), main_class)
               AS sub_class
    FROM model_scores GROUP BY sample_id
)
SELECT sample_id, main_class, main_score, sub_class, m.name AS main_name, s.name AS sub_name,
       CASE WHEN p.grade > 0.5 THEN 'grad 3' WHEN p.grade IS NOT NULL THEN 'ej grad 3' END AS grade
FROM pair_scores p
LEFT JOIN best USING (sample_id)
LEFT JOIN display_names m ON m.class_name = main_class
LEFT JOIN display_names s ON s.class_name = sub_class
