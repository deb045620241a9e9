-- uses: cigar_operations
SELECT aln_id, unnest(generate_series(from_pos, to_pos)) AS position FROM cigar_operations WHERE is_block
