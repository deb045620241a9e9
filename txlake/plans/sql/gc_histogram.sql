-- uses: read_bases
WITH reads AS (
    SELECT read_no, sample_id, mate, floor(100 * count(*) FILTER (base IN ('G', 'C')) / count(*) + 0.5)::INT AS gc
    FROM read_bases GROUP BY ALL
)
SELECT sample_id, mate, gc, count(read_no) AS n_reads
FROM (SELECT *, unnest(range(101))::INT AS gc FROM (SELECT DISTINCT sample_id, mate FROM reads))
LEFT JOIN reads USING (sample_id, mate, gc)
GROUP BY ALL
