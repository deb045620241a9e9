-- uses: subtype_report
SELECT *, 100 * n_samples / sum(n_samples) OVER (PARTITION BY arrival_month, qc_passed) AS share_pct
FROM (SELECT coalesce(strftime(arrived_on, '%Y-%m'), 'unknown') AS arrival_month, n_qc_failed = 0 AS qc_passed,
             main_subtype, count(*) AS n_samples, count(DISTINCT project_id) AS n_projects,
             count(*) FILTER (grade = 'Grad 3') AS n_grade3
      FROM subtype_report JOIN libraries USING (sample_id, project_id) GROUP BY ALL)
