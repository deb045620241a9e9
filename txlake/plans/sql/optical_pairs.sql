-- uses: examined_fragments
WITH RECURSIVE spots AS MATERIALIZED (
    SELECT sample_id, ends, qname, place, string_split(qname, ':')[:5] AS tile,
           split_part(qname, ':', 6)::BIGINT AS x, split_part(qname, ':', 7)::BIGINT AS y
    FROM examined_fragments WHERE is_pair AND regexp_full_match(qname, '([^:]*:){3}(\d{1,9}:){3}\d{1,9}')
), reached AS (
    SELECT sample_id, ends, tile, qname, place, x, y, place AS other_place FROM spots
    UNION
    SELECT r.sample_id, r.ends, r.tile, r.qname, r.place, s.x, s.y, s.place
    FROM reached r JOIN spots s USING (sample_id, ends, tile)
    WHERE abs(r.x - s.x) <= 100 AND abs(r.y - s.y) <= 100
)
SELECT DISTINCT sample_id, qname, true AS optical FROM reached WHERE other_place < place
