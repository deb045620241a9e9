-- uses: cigar_operations
SELECT a.*, flag & 2308 = 0 AS is_main, if(flag & 128 > 0, 2, 1) AS mate, coalesce(tags.nh, 1) > 1 AS multi,
       if(flag & 16 > 0, '-', '+') AS record_strand, if(flag & 144 IN (16, 128), '-', '+') AS fragment_strand,
       (pos + coalesce(span, 0) - 1)::BIGINT AS last_pos,
       if(flag & 16 > 0, last_pos + coalesce(trailing_clips, 0), pos - coalesce(leading_clips, 0)) AS five_prime,
       coalesce(n_introns, 0) AS n_introns, coalesce(block_bases, 0) AS block_bases
FROM alignments a
LEFT JOIN (SELECT aln_id, sum(advance) AS span, sum(n) FILTER (is_leading_clip) AS leading_clips,
                  sum(n) FILTER (is_trailing_clip) AS trailing_clips, count(*) FILTER (op = 'N') AS n_introns,
                  sum(n) FILTER (is_block) AS block_bases
           FROM cigar_operations GROUP BY ALL) USING (aln_id)
