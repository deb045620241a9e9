-- uses: sequence_counts
SELECT sample_id, mate, sequence, n AS n_reads, 100 * n / file_reads AS share_pct,
       coalesce(contains(sequence, upper(nullif(if(mate = 1, adapter_1, adapter_2), '')[:12])), false) AS has_adapter
FROM sequence_counts LEFT JOIN libraries USING (sample_id)
WHERE n >= 2 AND n * 1000 > file_reads
