-- uses: pair_subtype_calls, forest_probabilities
WITH calls AS (
    SELECT subtype_label, unnest(['forest', 'pairs', 'consensus']) AS model,
           unnest([class_name, sub_class, CASE WHEN class_name = sub_class THEN sub_class END]) AS call
    FROM libraries JOIN pair_subtype_calls USING (sample_id)
    LEFT JOIN (SELECT * FROM forest_probabilities WHERE predicted) USING (sample_id)
    WHERE subtype_label IN ('UroA', 'UroB', 'UroC', 'GU', 'Basal', 'Mes', 'ScNE')
)
SELECT model, subtype_label, coalesce(call, 'none') AS called, count(*) AS n_samples,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY model, subtype_label) AS share_pct
FROM calls
GROUP BY model, subtype_label, call
