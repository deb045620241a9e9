-- uses: primed_sheets, present_fastq
WITH files AS (
    SELECT sheet_id, file_name AS expected, min(modified_at) AS arrived_at
    FROM expected_fastq LEFT JOIN present_fastq USING (project_id, file_name) GROUP BY ALL
)
SELECT project_id, count(expected) AS n_expected, count(arrived_at) AS n_arrived,
       CASE WHEN n_expected > 0 AND n_arrived = n_expected THEN greatest(max(arrived_at), received_at) END AS ready_at
FROM primed_sheets LEFT JOIN files USING (sheet_id)
GROUP BY project_id, received_at
