-- uses: sheet_samples, sheet_headers
SELECT *
FROM (SELECT sheet_id, line_no, project_id, sample_id, 'delivery/' || project_id || '/star/' || bam AS expected_path
      FROM sheet_samples JOIN sheet_headers USING (sheet_id) WHERE project_id <> '')
ANTI JOIN stored_files ON path = expected_path
