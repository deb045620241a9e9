-- uses: primed_sheets, sheet_samples
WITH adapters AS (
    SELECT sheet_id, split_part(line, ',', 1) AS key,
           nullif(arg_min(split_part(line, ',', 2), line_no), '') AS bases
    FROM sheet_lines WHERE contains(line, ',') GROUP BY ALL
)
SELECT sample_id, project_id, profile, coalesce(species, sheet_species) AS species,
       coalesce(strandness, sheet_strandness) AS strandness,
       paired_end = 'true' AS paired, adapter_1, adapter_2, rin, concentration
FROM primed_sheets JOIN sheet_samples USING (sheet_id)
LEFT JOIN (SELECT sheet_id, bases AS adapter_1 FROM adapters WHERE key = 'Adapter') USING (sheet_id)
LEFT JOIN (SELECT sheet_id, bases AS adapter_2 FROM adapters WHERE key = 'AdapterRead2') USING (sheet_id)
WHERE sample_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY project_id, line_no) = 1
