-- uses: aligner_logs
WITH stages AS (
    SELECT sample_id, 'align' AS stage, project_id, path IS NULL AS to_run
    FROM libraries LEFT JOIN aligner_logs USING (project_id, sample_id)
    UNION ALL
    SELECT sample_id, 'quantify', project_id, sample_id NOT IN (SELECT sample_id FROM gene_results)
    FROM libraries WHERE profile = 'uroscan'
)
SELECT sample_id, stage, project_id, if(to_run, 'run', 'skip') AS action,
       count(*) FILTER (to_run) OVER (PARTITION BY project_id, stage) AS n_pending,
       stage = 'quantify' AND bool_or(to_run AND stage = 'align') OVER (PARTITION BY project_id) AS blocked
FROM stages
