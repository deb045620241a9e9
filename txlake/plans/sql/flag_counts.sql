WITH categories AS (
    SELECT sample_id, flag & 512 > 0 AS failed, true AS total, flag & 4 = 0 AS mapped, flag & 260 = 0 AS primary_mapped,
           flag & 256 > 0 AS secondary, flag & 2048 > 0 AS supplementary, flag & 1024 > 0 AS duplicate,
           flag & 1 > 0 AS paired, flag & 2 > 0 AS proper_pair, flag & 64 > 0 AS "first", flag & 128 > 0 AS "second",
           flag & 12 = 8 AS singleton
    FROM alignments
)
SELECT sample_id, category,
       count(*) FILTER (applies AND NOT failed) AS n_passed, count(*) FILTER (applies AND failed) AS n_failed
FROM (UNPIVOT categories ON COLUMNS(* EXCLUDE (sample_id, failed)) INTO NAME category VALUE applies)
GROUP BY ALL
