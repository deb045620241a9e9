-- uses: count_files_long
SELECT path, line_no, column_no, gene_id, sample_name,
       1e6 * rate / nullif(sum(rate) OVER (PARTITION BY path, column_no), 0) AS tpm
FROM (SELECT *, n / nullif(length, 0) AS rate FROM count_files_long)
