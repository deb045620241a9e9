-- uses: libraries, fastq_reads, alignments, entry_qc_figures, rna_base_metrics, strand_metrics, transcript_end_bias
SELECT project_id, e.sample_id, species, metrics_strand, n_optical, own_genome_pct, adapter_pct, mrna_pct, correct_pct,
       five_prime_bias, three_prime_bias, three_prime_half_pct, inner_distance_mode
FROM sheet_entries e
JOIN entry_qc_figures f ON f.sample_id = entry
LEFT JOIN rna_base_metrics b ON b.sample_id = entry
LEFT JOIN strand_metrics s ON s.sample_id = entry
LEFT JOIN transcript_end_bias t ON t.sample_id = entry
