-- uses: subtype_consensus
SELECT sample_id, count(DISTINCT row_no) AS n_genes, max(written_at) AS last_written_at, report_main, report_subtype, grade
FROM gene_results JOIN subtype_consensus USING (sample_id)
GROUP BY ALL
