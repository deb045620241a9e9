-- uses: sheet_samples, sheet_headers
SELECT sheet_id, line_no, sample_id,
       CASE sheet_strandness WHEN 'forward' THEN 1 WHEN 'reverse' THEN 2 ELSE 0 END AS count_code,
       ['none', 'forward', 'reverse'][count_code + 1] AS quant_strand,
       CASE WHEN strandness = 'forward' THEN 'FIRST_READ_TRANSCRIPTION_STRAND'
            WHEN sheet_strandness = 'reverse' THEN 'SECOND_READ_TRANSCRIPTION_STRAND'
            ELSE 'NONE' END AS metrics_strand,
       strandness IS NOT NULL AND strandness <> sheet_strandness AS differs
FROM sheet_samples JOIN sheet_headers USING (sheet_id)
