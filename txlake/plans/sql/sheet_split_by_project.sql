-- uses: sheet_samples
SELECT *,
       row_number() OVER (PARTITION BY sheet_id ORDER BY first_line)::INT AS sheet_sample_no,
       row_number() OVER (PARTITION BY sheet_id, sample_project ORDER BY first_line)::INT AS project_sample_no,
       count(DISTINCT sample_project) OVER (PARTITION BY sheet_id) > 1 AS shared
FROM (SELECT sheet_id, sample_project, sample_id, min(line_no) AS first_line, count(*) AS n_lines
      FROM sheet_samples WHERE sample_project IS NOT NULL AND sample_id IS NOT NULL GROUP BY ALL)
