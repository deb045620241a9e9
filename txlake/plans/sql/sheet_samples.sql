-- uses: sheet_sections
WITH raw AS (
    SELECT sheet_id, line_no, line_no = min(line_no) OVER (PARTITION BY sheet_id) AS is_names,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS texts
    FROM sheet_sections WHERE in_data
), fields AS (
    SELECT sheet_id, line_no, is_names, place,
           nullif(CASE WHEN regexp_full_match(text, '"(?:[^"]|"")*"') THEN replace(text[2:-2], '""', '"') ELSE text END,
                  '') AS value
    FROM (SELECT *, generate_subscripts(texts, 1) AS place, unnest(texts) AS text FROM raw)
), names AS (
    SELECT sheet_id, value AS name, min(place) AS place FROM fields WHERE is_names GROUP BY ALL
)
SELECT sheet_id, line_no,
       max(value) FILTER (name = 'Lane') AS lane,
       max(value) FILTER (name = 'Sample_ID') AS sample_id,
       max(value) FILTER (name = 'Sample_Project') AS sample_project,
       max(value) FILTER (name = 'Sample_Species') AS species,
       max(value) FILTER (name = 'Sample_Strandness') AS strandness,
       max(value) FILTER (name = 'Sample_RIN') AS rin,
       max(value) FILTER (name = 'Sample_Concentration') AS concentration,
       max(value) FILTER (name = 'fastq_1') AS fastq_1,
       max(value) FILTER (name = 'fastq_2') AS fastq_2,
       max(value) FILTER (name = 'bam') AS bam,
       max(value) FILTER (name = 'comment') AS remark
FROM fields LEFT JOIN names USING (sheet_id, place)
WHERE NOT is_names AND value IS NOT NULL
GROUP BY ALL
