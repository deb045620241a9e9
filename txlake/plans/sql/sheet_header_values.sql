-- uses: sheet_lines
SELECT s.sheet_id, header_key,
       rtrim(coalesce(string_agg(split_part(line, ',', 2), chr(10) ORDER BY line_no), ''), chr(10)) AS value,
       count(line_no)::INT AS n_lines
FROM (SELECT sheet_id, unnest(['ProjectID', 'PipelineName', 'PipelineVersion', 'PipelineProfile', 'RunFolder',
                               'Species', 'PairedEnd', 'Strandness', 'SharedFlowCell']) AS header_key
      FROM sample_sheets) s
LEFT JOIN sheet_lines l ON l.sheet_id = s.sheet_id AND split_part(line, ',', 1) = header_key
GROUP BY ALL
