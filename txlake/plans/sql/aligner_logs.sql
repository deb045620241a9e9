SELECT path, modified_at, content, split_part(path, '/', 2) AS project_id,
       regexp_extract(path, '([^/]+)_Log\.final\.out$', 1) AS sample_id
FROM stored_files
WHERE regexp_full_match(path, 'delivery/[^/]+/star/[^/]+_Log\.final\.out')
