-- uses: fragment_assignment, aligned_samples
SELECT sample_id, status, project_id, count(unit_id) AS n_units,
       100 * count(unit_id) / nullif(sum(count(unit_id)) OVER (PARTITION BY sample_id), 0) AS share_pct
FROM (SELECT *, unnest(['Assigned', 'MultiMapping', 'NoFeatures', 'Ambiguity']) AS status FROM aligned_samples)
LEFT JOIN fragment_assignment USING (sample_id, status)
GROUP BY sample_id, status, project_id
