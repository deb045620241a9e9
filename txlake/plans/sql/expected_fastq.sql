-- uses: sheet_samples, sheet_headers
SELECT sheet_id, line_no, mate, project_id, sample_id, if(mate = 1, fastq_1, fastq_2) AS file_name
FROM (SELECT *, unnest([1, 2]) AS mate FROM sheet_samples) JOIN sheet_headers USING (sheet_id)
WHERE project_id <> '' AND (mate = 1 OR paired_end = 'true')
