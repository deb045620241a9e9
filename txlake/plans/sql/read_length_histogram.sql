-- uses: sound_reads
SELECT sample_id, mate, length, count(*) AS n_reads, 100 * max(at_least) AS at_least_pct
FROM (SELECT sample_id, mate, length(seq)::INT AS length,
             cume_dist() OVER (PARTITION BY sample_id, mate ORDER BY length(seq) DESC) AS at_least
      FROM sound_reads)
GROUP BY ALL
