-- uses: aligner_log_entries
SELECT sample_id, label, value, project_id, modified_at,
       count(DISTINCT path) OVER (PARTITION BY sample_id, label) AS n_logs
FROM aligner_log_entries
WHERE label <> ''
QUALIFY row_number() OVER (PARTITION BY sample_id, label ORDER BY modified_at DESC, path DESC, line_no) = 1
