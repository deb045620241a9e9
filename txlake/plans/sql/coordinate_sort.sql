SELECT aln_id, sample_id, chrom, pos,
       row_number() OVER (PARTITION BY sample_id ORDER BY flag & 4, chrom, pos, flag & 16, aln_id) AS sort_no
FROM alignments
