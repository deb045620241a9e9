-- uses: sheet_violations
SELECT project_id, count(*) AS n_sheets, count(*) FILTER (NOT valid) AS n_rejected,
       first(sheet_id ORDER BY received_at, sheet_id) FILTER (valid) AS primed_sheet_id,
       max(received_at) AS last_received_at, last(valid ORDER BY received_at, sheet_id) AS last_valid
FROM (SELECT *, sheet_id NOT IN (SELECT sheet_id FROM sheet_violations) AS valid FROM sheet_headers)
WHERE project_id <> ''
GROUP BY project_id
