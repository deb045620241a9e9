-- uses: gtf_items
SELECT species, line_no, chrom, start_pos, end_pos, strand,
       arg_min(value, item_no) FILTER (key = 'gene_id') AS gene_id,
       arg_min(value, item_no) FILTER (key = 'transcript_id') AS transcript_id,
       arg_min(value, item_no) FILTER (key = 'gene_name') AS gene_name,
       arg_min(value, item_no) FILTER (key = 'gene_type') AS gene_type,
       try_cast(regexp_extract(arg_min(value, item_no) FILTER (key = 'exon_number'), '^[+-]?\d+$') AS INT) AS exon_number,
       feature, coalesce(bool_or(key = 'tag' AND value = 'housekeeping'), false) AS housekeeping
FROM gtf_rows LEFT JOIN gtf_items USING (species, line_no)
GROUP BY ALL
