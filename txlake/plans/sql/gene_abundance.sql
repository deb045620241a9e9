-- uses: transcript_abundance, gene_attributes
SELECT sample_id, gene_id, row_number() OVER (PARTITION BY sample_id ORDER BY gene_id) AS row_no,
       coalesce(gene_id || '_' || gene_name, gene_id) AS row_name, count(transcript_id) AS n_transcripts_hit,
       coalesce(sum(t.expected_count), 0) AS expected_count, coalesce(sum(t.tpm), 0) AS tpm
FROM (SELECT DISTINCT sample_id, species FROM transcript_abundance JOIN gene_attributes USING (gene_id))
JOIN gene_attributes USING (species)
LEFT JOIN transcript_abundance t USING (sample_id, gene_id)
GROUP BY sample_id, gene_id, gene_name
