-- uses: valid_sheets, present_fastq
WITH files AS (
    SELECT sheet_id, file_name, project_id, due_at, min(modified_at) AS arrived_at
    FROM expected_fastq
    JOIN (SELECT sheet_id, received_at + INTERVAL 36 HOURS AS due_at FROM valid_sheets) USING (sheet_id)
    LEFT JOIN present_fastq USING (project_id, file_name)
    WHERE file_name IS NOT NULL GROUP BY ALL
)
SELECT *, if(arrived_at IS NULL, 'missing', 'late') AS status
FROM files WHERE due_at < (SELECT max(modified_at) FROM stored_files) AND coalesce(arrived_at > due_at, true)
