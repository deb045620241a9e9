-- uses: contaminant_screen, adapter_content, duplicate_tags, gene_body_coverage, inner_distance
SELECT sample_id,
       (SELECT count(*) FROM duplicate_tags WHERE sample_id = l.sample_id AND tag = 'SQ') AS n_optical,
       (SELECT 100 - unmapped_pct FROM contaminant_screen
        WHERE sample_id = l.sample_id AND mate = 1 AND genome = l.species) AS own_genome_pct,
       (SELECT arg_max(cumulative_pct, position) FROM adapter_content
        WHERE sample_id = l.sample_id AND mate = 1) AS adapter_pct,
       (SELECT 100 * sum(coverage) FILTER (percentile > 50) / nullif(sum(coverage), 0) FROM gene_body_coverage
        WHERE sample_id = l.sample_id) AS three_prime_half_pct,
       (SELECT first(bin_start ORDER BY n_pairs DESC, bin_start) FROM inner_distance
        WHERE sample_id = l.sample_id AND n_pairs > 0) AS inner_distance_mode
FROM libraries l
