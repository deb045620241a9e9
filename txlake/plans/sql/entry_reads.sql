-- uses: sheet_entries
SELECT r.* REPLACE (entry AS sample_id) FROM fastq_reads r JOIN sheet_entries e ON e.sample_id = r.sample_id
