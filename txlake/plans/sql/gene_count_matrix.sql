-- uses: fragment_assignment, aligned_samples, gene_attributes, gene_lengths
SELECT sample_id, gene_id, project_id, gene_name, gene_type, length, count(unit_id) AS n
FROM aligned_samples
JOIN gene_attributes USING (species)
JOIN gene_lengths USING (gene_id)
LEFT JOIN fragment_assignment USING (sample_id, gene_id)
GROUP BY ALL
