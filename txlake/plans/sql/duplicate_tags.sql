-- uses: optical_pairs
SELECT unnest(aln_ids) AS aln_id, sample_id, qname, if(optical, 'SQ', 'LB') AS tag
FROM examined_fragments LEFT JOIN optical_pairs USING (sample_id, qname)
WHERE is_duplicate
