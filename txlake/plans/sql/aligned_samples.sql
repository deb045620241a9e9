-- uses: annotated_samples
SELECT * FROM annotated_samples WHERE sample_id IN (SELECT sample_id FROM alignments)
