-- uses: count_files_long
SELECT *, 100 * n / nullif(sum(n) OVER (PARTITION BY path, column_no), 0) AS share_pct
FROM (SELECT path, column_no, coalesce(nullif(nullif(gene_type, ''), 'NA'), 'unknown') AS gene_type, sample_name,
             sum(c.n)::BIGINT AS n, count(DISTINCT gene_id) FILTER (c.n > 0) AS n_detected
      FROM count_files_long c GROUP BY ALL)
