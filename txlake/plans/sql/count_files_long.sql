WITH fields AS (
    SELECT path, line_no, len(texts) AS n_fields, generate_subscripts(texts, 1) AS place, unnest(texts) AS text
    FROM (SELECT *, string_split(line, chr(9)) AS texts FROM count_lines)
), names AS (
    SELECT path, n_fields, place, text AS name, place > 6 AND text NOT IN ('gene_name', 'gene_type') AS is_sample
    FROM fields WHERE line_no = 2
), cells AS (
    SELECT * FROM fields JOIN names USING (path, n_fields, place) WHERE line_no > 2
), accepted AS MATERIALIZED (
    SELECT path, line_no, max(text) FILTER (place = 1) AS gene_id, max(text) FILTER (place = 6) AS length,
           arg_min(text, place) FILTER (name = 'gene_type') AS gene_type
    FROM cells GROUP BY path, line_no
    HAVING bool_and(regexp_full_match(text, '[0-9]{1,12}')) FILTER (is_sample OR place = 6)
)
SELECT path, line_no, row_number() OVER (PARTITION BY path, line_no ORDER BY place)::INT AS column_no, gene_id,
       length::BIGINT AS length, gene_type,
       replace(split_part(name, '/', -1), 'Aligned.sortedByCoord.out.bam', '') AS sample_name, text::BIGINT AS n
FROM cells JOIN accepted USING (path, line_no)
WHERE is_sample
