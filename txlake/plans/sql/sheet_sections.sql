-- uses: sheet_lines
SELECT sheet_id, line_no, line,
       last_value(heading IGNORE NULLS) OVER (PARTITION BY sheet_id ORDER BY line_no) AS section,
       coalesce(line_no > min(line_no) FILTER (contains(line, '[Data]')) OVER (PARTITION BY sheet_id), false) AS in_data
FROM (SELECT *, CASE WHEN split_part(line, ',', 1) LIKE '[%]' THEN split_part(line, ',', 1)[2:-2] END AS heading
      FROM sheet_lines)
