-- uses: count_files_long
SELECT path, line_no, column_no, gene_id, sample_name,
       1e9 * n / nullif(sum(n) OVER (PARTITION BY path, column_no), 0) / nullif(length, 0) AS fpkm
FROM count_files_long
