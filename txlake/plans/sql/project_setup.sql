-- uses: primed_sheets
SELECT h.sheet_id, nullif(h.project_id, '') AS project_id, nullif(h.profile, '') AS profile,
       CASE WHEN v.sheet_id IS NULL THEN 'rejected' WHEN p.sheet_id IS NULL THEN 'exists' ELSE 'primed' END AS status,
       p.pipeline_name || '/' || p.profile || '/' || p.project_id AS folder,
       p.sheet_species AS species, p.paired_end = 'true' AS paired, p.sheet_strandness AS strandness,
       p.profile = 'uroscan' AS run_report, p.profile <> 'uroscan' AS run_counts
FROM sheet_headers h
LEFT JOIN valid_sheets v ON v.sheet_id = h.sheet_id
LEFT JOIN primed_sheets p ON p.sheet_id = h.sheet_id
