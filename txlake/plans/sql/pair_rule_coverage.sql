-- uses: tested_rules
SELECT sample_id, classifier, count(*) AS n_rules, count(*) FILTER (kept) AS n_kept,
       100 * sum(if(kept, score, 0)) / nullif(sum(score), 0) AS kept_weight_pct,
       list_unique(flatten(list([if(tpm_a IS NULL, gene_a, NULL), if(tpm_b IS NULL, gene_b, NULL)])))::BIGINT
           AS n_missing_symbols
FROM tested_rules
GROUP BY sample_id, classifier
