-- uses: project_samples, mark_duplicates, unstranded_gene_hits
WITH samples AS (
    SELECT *, CASE WHEN lacks_fastq THEN 'missing_fastq'
                   WHEN bool_or(sample_id NOT IN (SELECT sample_id FROM alignments)) OVER (PARTITION BY project_id)
                   THEN 'missing_alignments' ELSE 'done' END AS status
    FROM project_samples WHERE profile <> 'uroscan'
), records AS (
    SELECT project_id, sample_id, aln_id, mate, sheet_species AS species, sheet_strandness,
           min(aln_id) OVER unit AS unit_id, bool_or(multi) OVER unit AS unit_multi
    FROM samples JOIN alignment_records USING (sample_id) WHERE flag & 260 = 0
    WINDOW unit AS (PARTITION BY project_id, sample_id, qname, if(paired_end = 'true', 0, aln_id))
), leaders AS (
    SELECT project_id, sample_id, unit_id, gene_id
    FROM records JOIN unstranded_gene_hits USING (aln_id, sample_id, species)
    WHERE NOT unit_multi AND sense = (sheet_strandness = 'forward')
    GROUP BY project_id, sample_id, unit_id, gene_id
    QUALIFY rank() OVER (PARTITION BY project_id, unit_id ORDER BY count(DISTINCT mate) DESC) = 1
), assigned AS (
    SELECT * FROM leaders QUALIFY count(*) OVER (PARTITION BY project_id, unit_id) = 1
), figures AS (
    SELECT project_id, sample_id,
           (SELECT count(*) FROM fastq_reads r WHERE r.sample_id = s.sample_id) AS n_reads,
           (SELECT count(*) FROM alignments a WHERE a.sample_id = s.sample_id AND flag & 260 = 0) AS n_primary,
           (SELECT count(*) FROM mark_duplicates d WHERE d.sample_id = s.sample_id AND is_duplicate) AS n_duplicates,
           count(unit_id) AS n_assigned, count(DISTINCT gene_id) AS n_genes
    FROM samples s LEFT JOIN assigned USING (project_id, sample_id)
    WHERE status = 'done'
    GROUP BY project_id, sample_id
)
SELECT project_id, sample_id, status, n_reads, n_primary, n_duplicates, n_assigned, n_genes
FROM samples LEFT JOIN figures USING (project_id, sample_id)
