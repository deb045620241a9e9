-- uses: per_base_quality, per_read_quality, base_content, gc_histogram, read_length_histogram, sequence_duplication_levels, adapter_content, contaminant_screen, assignment_summary, gene_body_coverage, inner_distance, project_qc_table, rna_base_metrics
WITH shown(sample_id, section, mate, point, raw) AS (
    SELECT sample_id, 'per_base_quality', mate, position::TEXT, mean FROM per_base_quality
    UNION ALL SELECT sample_id, 'per_read_quality', mate, mean_quality::TEXT, share_pct FROM per_read_quality
    UNION ALL SELECT sample_id, 'base_content', mate, position::TEXT, n_pct FROM base_content
    UNION ALL SELECT sample_id, 'gc_histogram', mate, gc::TEXT, n_reads FROM gc_histogram
    UNION ALL SELECT sample_id, 'read_length_histogram', mate, length::TEXT, n_reads FROM read_length_histogram
    UNION ALL SELECT sample_id, 'sequence_duplication_levels', mate, level::TEXT, reads_pct FROM sequence_duplication_levels
    UNION ALL SELECT sample_id, 'adapter_content', mate, position::TEXT, cumulative_pct FROM adapter_content
    UNION ALL SELECT sample_id, 'contaminant_screen', mate, genome, unmapped_pct FROM contaminant_screen
    UNION ALL SELECT sample_id, 'assignment_summary', 0, status, share_pct FROM assignment_summary
    UNION ALL SELECT sample_id, 'gene_body_coverage', 0, percentile::TEXT, scaled FROM gene_body_coverage
    UNION ALL SELECT sample_id, 'inner_distance', 0, bin_start::TEXT, n_pairs FROM inner_distance
    UNION ALL SELECT sample_id, 'project_qc_table', 0,
                     unnest(['n_reads', 'gc_pct', 'unique_pct', 'duplicate_pct', 'assigned_pct', 'mrna_pct']),
                     unnest([n_reads, gc_pct, unique_pct, duplicate_pct, assigned_pct, mrna_pct]) FROM project_qc_table
    UNION ALL SELECT sample_id, 'rna_base_metrics', 0, unnest(['mrna_pct', 'intronic_pct', 'intergenic_pct']),
                     unnest([mrna_pct, intronic_pct, intergenic_pct]) FROM rna_base_metrics
), scaled AS (
    SELECT sample_id, section, mate, point, project_id,
           if(section IN ('gc_histogram', 'read_length_histogram', 'inner_distance'),
              100 * raw / nullif(sum(raw) OVER (PARTITION BY sample_id, section, mate), 0), raw) AS value
    FROM shown JOIN libraries USING (sample_id)
)
SELECT *, count(*) OVER peers AS n_samples, median(value) OVER peers AS project_median
FROM scaled WHERE value IS NOT NULL
WINDOW peers AS (PARTITION BY project_id, section, mate, point)
