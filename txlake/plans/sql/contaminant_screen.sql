-- uses: read_words
WITH pieces AS (
    SELECT genome, upper(bases[start:start + 529]) AS piece
    FROM (SELECT *, unnest(generate_series(1, length(bases), 500)) AS start FROM genome_contigs)
), places AS (
    SELECT genome, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS word, count(*) AS n
    FROM (SELECT genome, piece[start:start + 30] AS word
          FROM (SELECT *, unnest(generate_series(1, length(piece) - 30)) AS start FROM pieces))
    GROUP BY ALL
), hits AS (
    SELECT sample_id, mate, read_name, genome, max(n) AS hits FROM read_words JOIN places USING (word) GROUP BY ALL
), screened AS (
    SELECT sample_id, mate, genome, coalesce(hits, 0) AS here,
           count(hits) OVER (PARTITION BY sample_id, mate, read_name) AS genomes
    FROM (SELECT *, unnest((SELECT list(DISTINCT genome) FROM genome_contigs)) AS genome
          FROM drawn_reads WHERE draw_no <= 500000)
    LEFT JOIN hits USING (sample_id, mate, read_name, genome)
)
SELECT sample_id, mate, genome, count(*) AS n_reads,
       avg(100 * (here = 0)::INT) AS unmapped_pct,
       avg(100 * (here = 1 AND genomes = 1)::INT) AS one_hit_one_genome_pct,
       avg(100 * (here > 1 AND genomes = 1)::INT) AS multi_hit_one_genome_pct,
       avg(100 * (here = 1 AND genomes > 1)::INT) AS one_hit_multi_genome_pct,
       avg(100 * (here > 1 AND genomes > 1)::INT) AS multi_hit_multi_genome_pct,
       avg(100 * (genomes = 0)::INT) AS no_genome_pct
FROM screened
GROUP BY ALL
