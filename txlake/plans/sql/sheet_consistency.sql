-- uses: sheet_samples, sheet_headers
SELECT *, n_other_project = 0 AND n_other_species = 0 AND n_bad_ids = 0 AS consistent
FROM (
    SELECT sheet_id, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples,
           count(DISTINCT sample_project) AS n_projects, count(DISTINCT species) AS n_species,
           count(*) FILTER (sample_project IS NULL OR sample_project <> project_id) AS n_other_project,
           count(*) FILTER (species IS NULL OR species <> sheet_species) AS n_other_species,
           count(*) FILTER (sample_id IS NULL OR NOT regexp_full_match(sample_id, '[A-Za-z0-9_-]+')) AS n_bad_ids
    FROM sheet_samples JOIN sheet_headers USING (sheet_id)
    GROUP BY ALL
)
