-- uses: covered_positions, alignment_records, gene_positions
SELECT aln_id, sample_id, species, gene_id, fragment_strand = strand AS sense, count(*) AS overlap_bases
FROM covered_positions JOIN alignment_records USING (aln_id) JOIN gene_positions USING (chrom, position)
WHERE flag & 260 = 0
GROUP BY ALL
