-- uses: annotated_positions, position_classes, aligned_samples
SELECT sample_id, count(position) AS aligned_bases,
       count(*) FILTER (class = 'coding') AS coding_bases, count(*) FILTER (class = 'utr') AS utr_bases,
       count(*) FILTER (class = 'intronic') AS intronic_bases, count(position) - count(class) AS intergenic_bases,
       NULL::BIGINT AS ribosomal_bases,
       100 * (coding_bases + utr_bases) / nullif(aligned_bases, 0) AS mrna_pct,
       100 * intronic_bases / nullif(aligned_bases, 0) AS intronic_pct,
       100 * intergenic_bases / nullif(aligned_bases, 0) AS intergenic_pct
FROM aligned_samples
LEFT JOIN (SELECT * FROM annotated_positions WHERE flag & 772 = 0) USING (sample_id, species)
LEFT JOIN position_classes USING (species, chrom, position)
GROUP BY sample_id
