-- uses: sound_reads
SELECT sample_id, count(*) AS n_reads,
       100 * sum(length(regexp_replace(seq, '[^GCgc]', '', 'g')))
           / nullif(sum(length(regexp_replace(seq, '[^ACGTacgt]', '', 'g'))), 0) AS gc_pct
FROM sound_reads
GROUP BY sample_id
