-- uses: transcript_models
SELECT species, chrom, position, ['coding', 'utr', 'intronic'][min(priority)] AS class
FROM (
    SELECT species, chrom, unnest(generate_series(start_pos, end_pos)) AS position, if(feature = 'CDS', 1, 2) AS priority
    FROM gtf_rows WHERE feature IN ('CDS', 'exon')
    UNION ALL
    SELECT species, chrom, unnest(generate_series(tx_start, tx_end)), 3 FROM transcript_models
)
GROUP BY species, chrom, position
