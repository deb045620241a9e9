SELECT sample_id, coalesce(genome, '') AS genome, coalesce(annotation, '') AS annotation, coalesce(bed, '') AS bed,
       r.genome IS NULL AS warning, coalesce(l.species IN ('Homo sapiens', 'Mus musculus'), false) AS transcript_qc
FROM libraries l
LEFT JOIN (VALUES
    (['rnaseq_mrna', 'rnaseq_total'], 'Homo sapiens', 'hg38', 'gencode.v33', 'hg38_RefSeq'),
    (['rnaseq_mrna', 'rnaseq_total'], 'Mus musculus', 'mm10', 'gencode.vM25', 'mm10_Gencode_VM18'),
    (['rnaseq_mrna', 'rnaseq_total'], 'Rattus norvegicus', 'Rnor_6.0', 'Rnor_6.0.104', ''),
    (['uroscan'], 'Homo sapiens', 'hg19', 'GRCh37.75', 'hg19_GencodeCompV19')
) r(profiles, species, genome, annotation, bed) ON r.species = l.species AND list_contains(profiles, profile)
