-- uses: examined_fragments
SELECT aln_id, sample_id, (flag & ~1024) + if(d.aln_id IS NULL, 0, 1024) AS flag, d.aln_id IS NOT NULL AS is_duplicate
FROM alignments LEFT JOIN (SELECT unnest(aln_ids) AS aln_id FROM examined_fragments WHERE is_duplicate) d USING (aln_id)
