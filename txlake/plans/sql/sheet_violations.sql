-- uses: sheet_headers
SELECT s.sheet_id, lower(name) || '_section' AS rule, NULL::VARCHAR AS found
FROM (SELECT sheet_id, unnest(['Header', 'Data']) AS name FROM sample_sheets) s
LEFT JOIN sheet_lines l ON l.sheet_id = s.sheet_id AND contains(line, '[' || name || ']')
GROUP BY s.sheet_id, name
HAVING count(line) <> 1 OR max(split_part(line, ',', 1)) <> '[' || name || ']'
UNION ALL SELECT sheet_id, 'project_missing', project_id FROM sheet_headers WHERE project_id = ''
UNION ALL SELECT sheet_id, 'name_missing', pipeline_name FROM sheet_headers WHERE pipeline_name = ''
UNION ALL SELECT sheet_id, 'version_missing', pipeline_version FROM sheet_headers WHERE pipeline_version = ''
UNION ALL SELECT sheet_id, 'profile_missing', profile FROM sheet_headers WHERE profile = ''
UNION ALL SELECT sheet_id, 'project_space', project_id FROM sheet_headers WHERE regexp_matches(project_id, '[ \t\n]')
UNION ALL SELECT sheet_id, 'project_dot', project_id FROM sheet_headers WHERE contains(project_id, '.')
UNION ALL SELECT sheet_id, 'profile_unknown', profile FROM sheet_headers
          WHERE profile NOT IN ('', 'rnaseq_mrna', 'rnaseq_total', 'uroscan')
UNION ALL SELECT sheet_id, 'species', sheet_species FROM sheet_headers
          WHERE sheet_species NOT IN ('Homo sapiens', 'Mus musculus', 'Rattus norvegicus')
UNION ALL SELECT sheet_id, 'paired', paired_end FROM sheet_headers WHERE paired_end NOT IN ('true', 'false')
UNION ALL SELECT sheet_id, 'shared_flowcell', shared_flowcell FROM sheet_headers
          WHERE shared_flowcell NOT IN ('true', 'false')
UNION ALL SELECT sheet_id, 'strandness', sheet_strandness FROM sheet_headers
          WHERE sheet_strandness NOT IN ('forward', 'reverse')
