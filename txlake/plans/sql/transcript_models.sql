-- uses: gtf_exons
SELECT transcript_id, gene_id, species, chrom, strand, min(start_pos) AS tx_start, max(end_pos) AS tx_end,
       cds_start, cds_end, string_agg(start_pos, ',' ORDER BY start_pos) AS exon_starts,
       string_agg(end_pos, ',' ORDER BY start_pos) AS exon_ends, sum(end_pos - start_pos + 1)::BIGINT AS length,
       housekeeping
FROM (SELECT DISTINCT transcript_id, gene_id, species, chrom, strand, start_pos, end_pos FROM gtf_exons)
JOIN (SELECT transcript_id, min(start_pos) FILTER (feature = 'CDS') AS cds_start,
             max(end_pos) FILTER (feature = 'CDS') AS cds_end, bool_or(housekeeping AND feature = 'exon') AS housekeeping
      FROM gtf_features GROUP BY ALL) USING (transcript_id)
GROUP BY ALL
