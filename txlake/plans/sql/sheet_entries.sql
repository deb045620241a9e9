-- uses: primed_sheets, sheet_samples, strand_codes
WITH adapters AS (
    SELECT sheet_id, arg_min(split_part(line, ',', 2), line_no) FILTER (starts_with(line, 'Adapter,')) AS adapter_1,
           arg_min(split_part(line, ',', 2), line_no) FILTER (starts_with(line, 'AdapterRead2,')) AS adapter_2
    FROM sheet_lines GROUP BY sheet_id
)
SELECT project_id || ' ' || s.sample_id AS entry, project_id, s.sample_id, species, metrics_strand, adapter_1, adapter_2,
       CASE metrics_strand[1] WHEN 'F' THEN 'forward' WHEN 'S' THEN 'reverse' END AS strandness
FROM primed_sheets JOIN sheet_samples s USING (sheet_id) JOIN strand_codes USING (sheet_id, line_no)
JOIN adapters USING (sheet_id)
WHERE s.sample_id IN (SELECT sample_id FROM fastq_reads UNION SELECT sample_id FROM alignments)
QUALIFY line_no = min(line_no) OVER (PARTITION BY sheet_id, s.sample_id)
