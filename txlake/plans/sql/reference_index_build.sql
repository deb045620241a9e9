-- uses: directed_transcript_words
WITH pieces AS (
    SELECT genome, upper(bases[start:start + 529]) AS piece
    FROM (SELECT *, unnest(generate_series(1, length(bases), 500)) AS start FROM genome_contigs)
), places AS MATERIALIZED (
    SELECT genome, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS canonical, count(*) AS n
    FROM (SELECT genome, piece[start:start + 30] AS word
          FROM (SELECT *, unnest(generate_series(1, length(piece) - 30)) AS start FROM pieces))
    WHERE regexp_full_match(word, '[ACGT]+')
    GROUP BY ALL
), genome_figures AS (
    SELECT genome, count(*) AS words, count(*) FILTER (n = 1) AS once, count(*) FILTER (genomes > 1) AS shared,
           max(n) AS most
    FROM (SELECT *, count(*) OVER (PARTITION BY canonical) AS genomes FROM places) GROUP BY genome
), transcript_figures AS (
    SELECT genome, count(*) AS transcribed, count(*) - count(n) AS spliced
    FROM (SELECT DISTINCT species AS genome, least(word, opposite) AS canonical FROM directed_transcript_words)
    LEFT JOIN places USING (genome, canonical) GROUP BY genome
), gaps AS (
    SELECT DISTINCT species, chrom, end_pos + 1 AS first_pos,
           lead(start_pos) OVER (PARTITION BY transcript_id ORDER BY start_pos) - 1 AS last_pos
    FROM (SELECT DISTINCT transcript_id, species, chrom, start_pos, end_pos FROM gtf_exons)
    WHERE transcript_id IN (SELECT transcript_id FROM transcript_sequences WHERE sequence IS NOT NULL)
)
SELECT genome, n_contigs, n_bases, coalesce(words, 0) AS n_words, coalesce(once, 0) AS n_unique_words,
       coalesce(shared, 0) AS n_shared_words, coalesce(most, 0) AS max_places,
       (SELECT count(sequence) FROM transcript_sequences WHERE species = sizes.genome) AS n_transcripts,
       coalesce(transcribed, 0) AS n_transcript_words, coalesce(spliced, 0) AS n_junction_words,
       (SELECT count(*) FROM gaps WHERE species = sizes.genome AND first_pos <= last_pos) AS n_introns
FROM (SELECT genome, count(*) AS n_contigs, sum(length(bases))::BIGINT AS n_bases FROM genome_contigs GROUP BY ALL) sizes
LEFT JOIN genome_figures USING (genome)
LEFT JOIN transcript_figures USING (genome)
