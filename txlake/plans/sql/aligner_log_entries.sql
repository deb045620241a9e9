-- uses: aligner_logs
SELECT path, modified_at, project_id, sample_id, line_no,
       trim(regexp_replace(split_part(line, chr(9), 1), '\|$', ''), ' ') AS label,
       trim(line[strpos(line, chr(9)) + 1:], ' ') AS value
FROM (SELECT *, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
      FROM (SELECT *, string_split_regex(decode(content), '\r?\n') AS lines FROM aligner_logs))
WHERE contains(line, chr(9))
