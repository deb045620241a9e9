-- uses: sound_reads, base_content, per_tile_quality, adapter_content, overrepresented_sequences
WITH counted AS (
    SELECT sample_id, mate, length(seq) AS l, length(regexp_replace(upper(seq), '[^GC]', '', 'g')) AS k FROM sound_reads
), points AS (
    -- The part of a read's unit that lies below the upper border of gc, less the part below its lower border.
    SELECT sample_id, mate, gc,
           sum(if(gc = 100, 1, least(greatest((gc + 0.5::DOUBLE) * l / 100 - k + 0.5, 0), 1))
               - if(gc = 0, 0, least(greatest((gc - 0.5::DOUBLE) * l / 100 - k + 0.5, 0), 1))) AS observed,
           exp(-((gc - avg(100 * k / l)) ** 2) / (2 * greatest(var_pop(100 * k / l), 1))) AS fitted
    FROM (SELECT *, unnest(generate_series(0, 100)) AS gc FROM counted) GROUP BY sample_id, mate, gc
), gaps AS (
    SELECT *, 100 * abs(observed / sum(observed) OVER file - fitted / sum(fitted) OVER file) AS gap
    FROM points WINDOW file AS (PARTITION BY sample_id, mate)
), measured AS (
    SELECT sample_id, mate, 'gc' AS module, sum(gap) AS value FROM gaps GROUP BY ALL
    UNION ALL SELECT sample_id, mate, 'base_content', max(greatest(abs(a_pct - t_pct), abs(g_pct - c_pct)))
              FROM base_content GROUP BY ALL
    UNION ALL SELECT sample_id, mate, 'tile', max(baseline - mean) FROM per_tile_quality GROUP BY ALL
    UNION ALL SELECT sample_id, mate, 'adapter', arg_max(cumulative_pct, position) FROM adapter_content GROUP BY ALL
    UNION ALL SELECT sample_id, mate, 'overrepresented', max(share_pct) FROM overrepresented_sequences GROUP BY ALL
), limits(module, warns, fails, otherwise) AS (
    VALUES ('base_content', 10, 20, NULL), ('tile', 5, 10, NULL), ('adapter', 5, 10, NULL),
           ('overrepresented', 0.1, 1, 0), ('gc', 15, 30, NULL)
)
SELECT sample_id, mate, module, worst AS value,
       CASE WHEN worst > fails + 1e-11 THEN 'fail' WHEN worst > warns + 1e-11 THEN 'warn'
            WHEN worst IS NOT NULL THEN 'pass' END AS verdict
FROM (SELECT *, coalesce(value, otherwise) AS worst
      FROM (SELECT DISTINCT sample_id, mate FROM counted) CROSS JOIN limits
      LEFT JOIN measured USING (sample_id, mate, module))
