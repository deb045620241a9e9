-- uses: drawn_reads
WITH screened AS (
    SELECT sample_id, mate, read_name, regexp_replace(upper(seq), '[^ACGT]', 'N', 'g') AS seq
    FROM drawn_reads WHERE draw_no <= 500000 AND length(seq) >= 31
), strands AS (
    SELECT DISTINCT seq, unnest(['+', '-']) AS strand, unnest([seq, reverse(translate(seq, 'ACGT', 'TGCA'))]) AS turned
    FROM screened
), letters AS MATERIALIZED (
    SELECT genome, chrom, generate_subscripts(letters, 1) AS position, unnest(letters) AS letter
    FROM (SELECT *, string_split(regexp_replace(upper(bases), '[^ACGT]', '-', 'g'), '') AS letters FROM genome_contigs)
), genome_words AS (
    SELECT genome, chrom, position, string_agg(letter, '') OVER ten AS word FROM letters
    WINDOW ten AS (PARTITION BY genome, chrom ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), candidates AS (
    -- Two mismatches leave one of the first three words of ten bases intact.
    SELECT DISTINCT seq, strand, turned, genome, chrom, position - skipped AS pos
    FROM (SELECT *, unnest([0, 10, 20]) AS skipped FROM strands) JOIN genome_words ON word = turned[skipped + 1:skipped + 10]
), places AS (
    SELECT seq, genome, chrom, pos, strand, count(*) FILTER (letter <> turned[i])::INT AS mismatches
    FROM (SELECT *, pos + i - 1 AS position FROM (SELECT *, unnest(generate_series(1, length(seq))) AS i FROM candidates))
    JOIN letters USING (genome, chrom, position)
    GROUP BY ALL HAVING count(*) = length(seq) AND mismatches <= 2
), best AS (
    SELECT *, count(*) OVER (PARTITION BY seq, genome) AS n_places FROM places
    QUALIFY row_number() OVER (PARTITION BY seq, genome ORDER BY mismatches, chrom, pos, strand) = 1
)
SELECT sample_id, mate, read_name, genome, n_places, mismatches, chrom, pos, strand,
       count(*) OVER (PARTITION BY sample_id, mate, read_name)::INT AS n_genomes
FROM screened JOIN best USING (seq)
