-- uses: unstranded_gene_hits
SELECT aln_id, gene_id, sample_id, overlap_bases
FROM unstranded_gene_hits JOIN libraries USING (sample_id, species)
WHERE strandness IS DISTINCT FROM if(sense, 'reverse', 'forward')
