-- uses: pair_subtype_calls, forest_probabilities
WITH pairs AS (
    SELECT sample_id, main_class, classifier AS class_name, model_no, value,
           value IS NOT NULL AND row_number() OVER (PARTITION BY sample_id ORDER BY value DESC NULLS LAST, model_no) = 1
               AS is_max
    FROM (SELECT sample_id, main_class, unnest(generate_series(1, 8)) AS model_no,
                 unnest(['Uro', 'GU', 'Basal', 'Mes', 'ScNE', 'UroA', 'UroB', 'UroC']) AS classifier
          FROM pair_subtype_calls)
    LEFT JOIN model_scores USING (sample_id, classifier, model_no)
)
SELECT sample_id, 'forest' AS panel,
       list_position(['UroA', 'UroB', 'UroC', 'GU', 'Basal', 'Mes', 'ScNE'], class_name) AS place,
       name, probability AS score, predicted AS is_max
FROM forest_probabilities JOIN display_names USING (class_name)
UNION ALL
SELECT sample_id, if(model_no <= 5, 'main', 'uro'), ((model_no - 1) % 5 + 1)::INT, name, value, is_max
FROM pairs JOIN display_names USING (class_name)
WHERE model_no <= 5 OR main_class = 'Uro'
