-- uses: fragment_assignment
SELECT sample_id, gene_id, count(*) AS n FROM fragment_assignment WHERE status = 'Assigned' GROUP BY ALL
