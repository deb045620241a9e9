-- uses: sheet_violations
SELECT *,
       row_number() OVER (PARTITION BY project_id ORDER BY received_at, sheet_id) AS sheet_no,
       count(*) OVER (PARTITION BY project_id) AS n_valid
FROM sheet_headers ANTI JOIN sheet_violations USING (sheet_id)
