-- uses: primed_sheets, missing_fastq
SELECT project_id, sample_id, profile, sheet_species, sheet_strandness, paired_end, rin,
       sheet_id IN (SELECT sheet_id FROM missing_fastq) AS lacks_fastq
FROM primed_sheets JOIN sheet_samples USING (sheet_id)
WHERE sample_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY sheet_id, sample_id)
