-- uses: alignment_records
SELECT sample_id, count(DISTINCT qname) AS n_input,
       count(DISTINCT qname) FILTER (NOT read_multi) AS n_unique, count(DISTINCT qname) FILTER (read_multi) AS n_multi,
       100 * n_unique / n_input AS unique_pct, 100 * n_multi / n_input AS multi_pct,
       coalesce(sum(n_introns) FILTER (is_main AND NOT read_multi), 0)::BIGINT AS n_splices,
       100 * sum(tags.nm) FILTER (is_main AND NOT read_multi)
           / nullif(sum(block_bases) FILTER (is_main AND NOT read_multi AND tags.nm IS NOT NULL), 0) AS mismatch_pct
FROM (SELECT *, bool_or(multi) FILTER (is_main) OVER (PARTITION BY sample_id, qname) AS read_multi FROM alignment_records)
GROUP BY sample_id
