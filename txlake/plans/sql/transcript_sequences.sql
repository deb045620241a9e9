-- uses: gtf_exons
SELECT transcript_id, gene_id, species, length,
       CASE WHEN inside THEN if(strand = '+', joined, reverse(translate(joined, 'ACGT', 'TGCA'))) END AS sequence
FROM (
    SELECT transcript_id, gene_id, species, strand, sum(end_pos - start_pos + 1)::BIGINT AS length,
           bool_and(start_pos >= 1 AND end_pos <= length(bases)) AS inside,
           upper(string_agg(bases[start_pos:end_pos], '' ORDER BY start_pos)) AS joined
    FROM (SELECT DISTINCT transcript_id, gene_id, species, chrom, strand, start_pos, end_pos FROM gtf_exons) e
    LEFT JOIN genome_contigs c ON c.genome = e.species AND c.chrom = e.chrom
    GROUP BY ALL
)
