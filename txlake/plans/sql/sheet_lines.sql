SELECT sheet_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (
    SELECT sheet_id, string_split(regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10)) AS lines
    FROM sample_sheets
    WHERE content <> ''
)
