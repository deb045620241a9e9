-- uses: covered_positions, alignment_records, annotated_samples
SELECT aln_id, sample_id, species, chrom, position, flag, is_main, multi, fragment_strand
FROM covered_positions JOIN alignment_records USING (aln_id) JOIN annotated_samples USING (sample_id)
