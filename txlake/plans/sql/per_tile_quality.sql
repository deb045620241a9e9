-- uses: read_bases
SELECT *, avg(mean) OVER (PARTITION BY sample_id, mate, position) AS baseline
FROM (SELECT sample_id, mate, split_part(read_name, ':', 5)::INT AS tile, position, count(*) AS n, avg(quality) AS mean
      FROM read_bases WHERE regexp_full_match(read_name, '([^:]*:){3}(\d{1,9}:){3}\d{1,9}') GROUP BY ALL)
