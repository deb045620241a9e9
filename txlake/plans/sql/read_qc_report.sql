-- uses: per_base_quality, base_content
WITH sound AS (
    SELECT sample_id, mate, count(*) AS n_sound, sum(length(seq))::BIGINT AS n_bases,
           min(length(seq))::INT AS min_length, max(length(seq))::INT AS max_length,
           100 * sum(length(regexp_replace(seq, '[^GCgc]', '', 'g')))
               / nullif(sum(length(regexp_replace(seq, '[^ACGTacgt]', '', 'g'))), 0) AS gc_pct,
           CASE WHEN count(DISTINCT upper(seq)) < 0.5 * count(*) THEN 'fail'
                WHEN count(DISTINCT upper(seq)) < 0.7 * count(*) THEN 'warn' ELSE 'pass' END AS duplication_verdict
    FROM sound_reads GROUP BY ALL
), quality AS (
    SELECT sample_id, mate, CASE WHEN bool_or(p25 < 5 OR median < 20) THEN 'fail'
                                 WHEN bool_or(p25 < 10 OR median < 25) THEN 'warn' ELSE 'pass' END AS quality_verdict
    FROM per_base_quality GROUP BY ALL
), uncalled AS (
    SELECT sample_id, mate, CASE WHEN bool_or(n_pct > 20) THEN 'fail'
                                 WHEN bool_or(n_pct > 5) THEN 'warn' ELSE 'pass' END AS n_verdict
    FROM base_content GROUP BY ALL
)
SELECT sample_id, mate, coalesce(n_sound, 0) AS n_reads, n_rows - n_reads AS n_rejected, n_bases, min_length,
       max_length, gc_pct, quality_verdict, n_verdict, duplication_verdict
FROM (SELECT sample_id, mate, count(*) AS n_rows FROM fastq_reads GROUP BY ALL)
LEFT JOIN sound USING (sample_id, mate)
LEFT JOIN quality USING (sample_id, mate)
LEFT JOIN uncalled USING (sample_id, mate)
