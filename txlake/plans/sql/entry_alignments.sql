-- uses: sheet_entries
SELECT a.* REPLACE (entry AS sample_id, row_number() OVER (ORDER BY a.aln_id) AS aln_id)
FROM alignments a JOIN sheet_entries e ON e.sample_id = a.sample_id
