-- uses: gene_positions
WITH segments AS (
    SELECT gene_id, species, chrom, strand, min(position) AS low, max(position) AS high, count(*) AS n
    FROM (SELECT *, position - row_number() OVER (PARTITION BY gene_id ORDER BY position) AS run FROM gene_positions)
    GROUP BY gene_id, species, chrom, strand, run
)
SELECT gene_id, species, chrom, strand, n_exons, count(*)::INT AS n_segments,
       string_agg(low, ';' ORDER BY low) AS starts, string_agg(high, ';' ORDER BY low) AS ends, sum(n)::BIGINT AS length
FROM segments
JOIN (SELECT gene_id, count(DISTINCT (start_pos, end_pos))::INT AS n_exons FROM gtf_exons GROUP BY ALL) USING (gene_id)
GROUP BY ALL
