-- uses: report_sample_facts, report_findings, aligner_qc_flags
SELECT sample_id, project_id, main_subtype, subclass, grade, rin, dv200, concentration, arrival_date,
       n_failed AS n_qc_failed, 'Godkänd' AS rna_quality, DATE '2026-01-15' AS report_date
FROM report_sample_facts JOIN report_findings USING (sample_id) JOIN aligner_qc_flags USING (project_id, sample_id)
