-- uses: optical_pairs
WITH RECURSIVE search AS (
    SELECT sample_id, count(*) - count(optical) AS n_pairs, count(*) FILTER (NOT is_duplicate) AS n_distinct,
           0 AS step, 0.5::DOUBLE AS low, 1e30 AS high
    FROM examined_fragments LEFT JOIN optical_pairs USING (sample_id, qname) WHERE is_pair GROUP BY sample_id
    UNION ALL
    SELECT sample_id, n_pairs, n_distinct, step + 1, if(too_small, middle, low), if(too_small, high, middle)
    FROM (SELECT *, sqrt(low * high) AS middle, tanh(n_pairs / middle / 2) AS t,
                 middle * 2 * t / (1 + t) < n_distinct AS too_small
          FROM search WHERE step < 80)
)
SELECT sample_id, n_pairs, n_distinct, if(n_pairs > n_distinct, high, NULL) AS library_size,
       library_size * (1 - exp(-2 * n_pairs / library_size)) AS distinct_at_double_depth
FROM search WHERE step = 80
