-- uses: count_files_long
SELECT sample_id, gene_id, arg_min(n, line_no) AS n, path, written_at
FROM (
    SELECT *, regexp_replace(sample_name, '_$', '') AS sample_id
    FROM count_files_long JOIN (SELECT path, max(written_at) AS written_at FROM count_lines GROUP BY ALL) USING (path)
    QUALIFY rank() OVER (PARTITION BY sample_id ORDER BY written_at DESC, path DESC, column_no) = 1
)
GROUP BY ALL
