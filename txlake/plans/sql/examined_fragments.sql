-- uses: alignment_records
WITH main AS (
    SELECT aln_id, sample_id, qname, concat_ws(' ', chrom, record_strand, five_prime) AS record_end,
           coalesce(list_sum(list_filter(list_transform(string_split(qual, ''), lambda c: ascii(c) - 33),
                                         lambda q: q >= 15)), 0) AS score,
           count(*) OVER name = 2 AND sum(mate) OVER name = 3 AS is_pair
    FROM alignment_records WHERE is_main
    WINDOW name AS (PARTITION BY sample_id, qname)
), members AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id, ends ORDER BY score DESC, qname, aln_ids[1]) AS place
    FROM (SELECT sample_id, qname, is_pair, list_sort(list(record_end)) AS ends, sum(score) AS score,
                 list_sort(list(aln_id)) AS aln_ids
          FROM main GROUP BY sample_id, qname, is_pair, if(is_pair, 0, aln_id))
)
SELECT *, place > 1 OR NOT is_pair AND EXISTS (
           SELECT 1 FROM main WHERE main.is_pair AND main.sample_id = m.sample_id AND record_end = m.ends[1]
       ) AS is_duplicate
FROM members m
