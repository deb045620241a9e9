-- uses: alignment_records, annotated_samples, gtf_exons
WITH junctions AS (
    SELECT sample_id, species, chrom, from_pos AS intron_start, to_pos AS intron_end,
           count(*) FILTER (NOT multi) AS n_unique, count(*) FILTER (multi) AS n_multi
    FROM alignment_records JOIN cigar_operations USING (aln_id) JOIN annotated_samples USING (sample_id)
    WHERE is_main AND op = 'N'
    GROUP BY ALL
), gaps AS (
    SELECT DISTINCT species, chrom, end_pos + 1 AS intron_start, true AS known,
           lead(start_pos) OVER (PARTITION BY transcript_id ORDER BY start_pos) - 1 AS intron_end
    FROM (SELECT DISTINCT transcript_id, species, chrom, start_pos, end_pos FROM gtf_exons)
)
SELECT sample_id, chrom, intron_start, intron_end, n_unique, n_multi, known IS NOT NULL AS annotated,
       CASE WHEN least(intron_start, intron_end - 1) >= 1 AND greatest(intron_start + 1, intron_end) <= length(bases)
            THEN upper(bases[intron_start:intron_start + 1] || bases[intron_end - 1:intron_end]) END AS motif,
       motif IN ('GTAG', 'CTAC', 'GCAG', 'CTGC', 'ATAC', 'GTAT') AS canonical
FROM junctions
LEFT JOIN gaps USING (species, chrom, intron_start, intron_end)
LEFT JOIN (SELECT genome AS species, chrom, bases FROM genome_contigs) USING (species, chrom)
