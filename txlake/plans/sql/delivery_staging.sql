-- uses: primed_sheets
SELECT * FROM (
    SELECT path, project_id, 'result' AS origin, octet_length(content) AS n_bytes
    FROM (SELECT *, string_split(path, '/')[:-2] AS folders FROM stored_files)
    JOIN primed_sheets ON folders[1] = 'delivery' AND folders[2] = project_id
    WHERE len(list_filter(folders[4:], lambda name: folders[3] = 'bladderreport' AND starts_with(name, 'tmp_')
                                                 OR folders[3] = 'star' AND ends_with(name, '__STARtmp'))) = 0
    UNION ALL
    SELECT 'delivery/' || project_id || '/samplesheets/' || file_name, project_id, 'sheet', strlen(content)
    FROM primed_sheets JOIN sample_sheets USING (sheet_id, file_name)
)
QUALIFY origin = max(origin) OVER (PARTITION BY path)
