-- uses: sample_read_figures, mapping_summary, duplication_metrics, read_genomic_origin
SELECT sample_id, stage, metric, value::DOUBLE AS value
FROM (
    UNPIVOT (SELECT 'reads' AS stage, * FROM sample_read_figures
             UNION ALL BY NAME SELECT 'mapping' AS stage, * FROM mapping_summary
             UNION ALL BY NAME SELECT 'duplicates' AS stage, * FROM duplication_metrics
             UNION ALL BY NAME SELECT 'origin' AS stage, * FROM read_genomic_origin)
    ON COLUMNS(* EXCLUDE (sample_id, stage)) INTO NAME metric VALUE value
)
