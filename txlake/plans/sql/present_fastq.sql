-- uses: expected_fastq
SELECT DISTINCT project_id, file_name, path, modified_at
FROM expected_fastq JOIN stored_files ON file_name = split_part(path, '/', -1)
WHERE starts_with(path, 'input/' || project_id || '/')
   OR starts_with(path, 'delivery/' || project_id || '/fastq/' || project_id || '/')
