-- uses: read_exon_overlaps, annotated_samples
WITH records AS (
    SELECT aln_id, sample_id, qname, mate, multi,
           if(paired, min(aln_id) OVER (PARTITION BY sample_id, qname), aln_id) AS unit_id
    FROM alignment_records JOIN annotated_samples USING (sample_id) WHERE flag & 260 = 0
), leaders AS (
    SELECT unit_id, gene_id FROM records JOIN read_exon_overlaps USING (aln_id) GROUP BY unit_id, gene_id
    QUALIFY rank() OVER (PARTITION BY unit_id ORDER BY count(DISTINCT mate) DESC) = 1
)
SELECT unit_id, sample_id, qname,
       CASE WHEN bool_or(multi) THEN 'MultiMapping' WHEN count(leaders.gene_id) = 0 THEN 'NoFeatures'
            WHEN count(DISTINCT leaders.gene_id) = 1 THEN 'Assigned' ELSE 'Ambiguity' END AS status,
       CASE WHEN status = 'Assigned' THEN max(leaders.gene_id) END AS gene_id
FROM records LEFT JOIN leaders USING (unit_id)
GROUP BY unit_id, sample_id, qname
