-- uses: sequence_counts
SELECT sample_id, mate, level, count(*) AS n_sequences, sum(n)::BIGINT AS n_reads,
       100 * count(*) / max(file_sequences) AS sequences_pct, 100 * sum(n) / max(file_reads) AS reads_pct
FROM (SELECT *, list_max(list_filter([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 50, 100, 500, 1000, 5000, 10000],
                                     lambda step: step <= n)) AS level
      FROM sequence_counts)
GROUP BY ALL
