-- uses: pair_subtype_calls, forest_probabilities
WITH calls AS (
    SELECT sample_id, if(class_name LIKE 'Uro%', 'Urotel-lik', name) AS forest_main, name AS forest_subtype,
           main_name AS pair_main, sub_name AS pair_subtype, grade
    FROM pair_subtype_calls
    LEFT JOIN (SELECT * FROM forest_probabilities JOIN display_names USING (class_name) WHERE predicted) USING (sample_id)
)
SELECT *,
       if(forest_main = pair_main, pair_main, 'Ej Bedömbar:' || forest_main || '|' || pair_main) AS consensus_main,
       if(forest_subtype = pair_subtype, pair_subtype, 'Ej Bedömbar:' || forest_subtype || '|' || pair_subtype)
           AS consensus_subtype,
       regexp_replace(consensus_main, ':.*', ':') AS report_main,
       regexp_replace(consensus_subtype, ':.*', ':') AS report_subtype
FROM calls
