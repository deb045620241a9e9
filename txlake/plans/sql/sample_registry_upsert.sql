-- uses: valid_sheets, sheet_samples
SELECT project_id, sample_id,
       arg_min(sheet_id, sheet_no) OVER listing AS first_sheet_id, sheet_id AS last_sheet_id,
       count(*) OVER listing AS n_sheets, species, rin, concentration, fastq_1, sheet_no = n_valid AS active
FROM (SELECT * FROM sheet_samples WHERE sample_id IS NOT NULL
      QUALIFY line_no = min(line_no) OVER (PARTITION BY sheet_id, sample_id))
JOIN valid_sheets USING (sheet_id)
WINDOW listing AS (PARTITION BY project_id, sample_id)
QUALIFY sheet_no = max(sheet_no) OVER listing
