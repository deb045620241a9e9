SELECT project_id, folder, './' || path[length(prefix) + 1:] AS relative_path, md5(content) AS md5,
       octet_length(content) AS n_bytes
FROM (SELECT *, 'delivery/' || project_id || '/' || folder || if(folder = 'fastq', '/' || project_id, '') || '/' AS prefix
      FROM (SELECT *, split_part(path, '/', 2) AS project_id, unnest(['fastq', 'star', 'featurecounts']) AS folder
            FROM stored_files))
WHERE starts_with(path, prefix)
