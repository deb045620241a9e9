-- uses: project_samples, aligner_qc_flags, gene_results, report_findings
SELECT project_id, sample_id, expression_source, coalesce(rin, 'Ej tillgänglig') AS rin,
       CASE WHEN lacks_fastq THEN 'missing_fastq' WHEN expression_source IS NULL THEN 'missing_expression'
            WHEN path IS NULL THEN 'missing_log' ELSE 'done' END AS status,
       if(status = 'done', main_subtype, NULL) AS main_subtype, if(status = 'done', subclass, NULL) AS subclass,
       if(status = 'done', grade, NULL) AS grade, if(status = 'done', n_failed, NULL) AS n_qc_failed
FROM project_samples
LEFT JOIN (SELECT DISTINCT sample_id, expression_source FROM run_expression) USING (sample_id)
LEFT JOIN report_findings USING (sample_id)
LEFT JOIN aligner_qc_flags USING (project_id, sample_id)
WHERE profile = 'uroscan'
