-- uses: sample_read_figures, aligner_log_entries, duplication_metrics, assignment_summary, rna_base_metrics
SELECT sample_id, project_id, n_reads, gc_pct, unique_pct, duplicate_pct, share_pct AS assigned_pct, mrna_pct,
       list_count([n_reads, gc_pct, unique_pct, duplicate_pct, share_pct, mrna_pct])::INT AS n_figures
FROM libraries
LEFT JOIN sample_read_figures USING (sample_id)
LEFT JOIN (SELECT project_id, sample_id,
                  try_cast(regexp_extract(arg_min(value, line_no), '^(\d+(\.\d+)?)%?$', 1) AS DOUBLE) AS unique_pct
           FROM aligner_log_entries WHERE label = 'Uniquely mapped reads %' GROUP BY ALL) USING (project_id, sample_id)
LEFT JOIN duplication_metrics USING (sample_id)
LEFT JOIN (SELECT * FROM assignment_summary WHERE status = 'Assigned') USING (project_id, sample_id)
LEFT JOIN rna_base_metrics USING (sample_id)
