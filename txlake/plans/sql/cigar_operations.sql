WITH steps AS (
    SELECT aln_id, pos, step_no, step[-1] AS op, step[:-2]::BIGINT AS n, if(contains('MDN=X', op), n, 0) AS advance
    FROM (SELECT *, generate_subscripts(steps, 1) AS step_no, unnest(steps) AS step
          FROM (SELECT aln_id, pos, regexp_extract_all(cigar, '\d+\D') AS steps FROM alignments))
)
SELECT aln_id, op, n, advance, op IN ('M', '=', 'X') AND n > 0 AS is_block,
       (pos + sum(advance) OVER so_far - advance)::BIGINT AS from_pos,
       (pos + sum(advance) OVER so_far - 1)::BIGINT AS to_pos,
       bool_and(op IN ('S', 'H')) OVER so_far AS is_leading_clip,
       bool_and(op IN ('S', 'H')) OVER (PARTITION BY aln_id ORDER BY step_no DESC) AS is_trailing_clip
FROM steps
WINDOW so_far AS (PARTITION BY aln_id ORDER BY step_no)
