SELECT sample_id, count(*) FILTER (n_against = 0) AS n_sense, count(*) FILTER (n_against = n_hits) AS n_antisense,
       count(*) - n_sense - n_antisense AS n_mixed, 100 * n_sense / nullif(n_sense + n_antisense, 0) AS sense_pct,
       CASE WHEN sense_pct < 30 THEN 'reverse' WHEN sense_pct >= 70 THEN 'forward'
            WHEN sense_pct IS NOT NULL THEN 'none' END AS inferred,
       strandness AS declared, inferred = strandness AS agrees
FROM (SELECT sample_id, fragment_id, count(*) AS n_hits, count(*) FILTER (antisense) AS n_against
      FROM transcript_hits GROUP BY ALL)
LEFT JOIN libraries USING (sample_id)
GROUP BY sample_id, strandness
