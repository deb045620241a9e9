-- uses: primed_sheets, missing_fastq
WITH files AS (
    SELECT project_id, file_name, sheet_id IN (SELECT sheet_id FROM missing_fastq) AS halted,
           min(path) FILTER (path LIKE 'delivery/%') AS delivered, min(path) FILTER (path LIKE 'input/%') AS waiting
    FROM expected_fastq SEMI JOIN primed_sheets USING (sheet_id) LEFT JOIN present_fastq USING (project_id, file_name)
    WHERE file_name IS NOT NULL
    GROUP BY project_id, file_name, sheet_id
)
SELECT project_id, file_name,
       CASE WHEN halted THEN 'halted' WHEN delivered IS NOT NULL THEN 'keep' ELSE 'move' END AS action,
       CASE action WHEN 'keep' THEN delivered WHEN 'move' THEN waiting END AS source_path,
       CASE action WHEN 'keep' THEN delivered
                   WHEN 'move' THEN 'delivery/' || project_id || '/fastq/' || project_id || '/' || file_name
       END AS target_path
FROM files
