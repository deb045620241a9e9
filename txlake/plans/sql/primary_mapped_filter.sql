SELECT aln_id, sample_id, qname, flag, chrom, pos, cigar, tags.nh AS nh FROM alignments WHERE flag & 260 = 0
