-- uses: sound_reads
WITH tallies AS (
    SELECT sample_id, mate, upper(seq[position:position + 6]) AS word, position::INT AS position, count(*) AS observed
    FROM (SELECT *, unnest(generate_series(1, length(seq) - 6)) AS position FROM sound_reads)
    WHERE regexp_full_match(word, '[ACGT]{7}') GROUP BY ALL
), in_excess AS (
    SELECT *, sum(observed) OVER (PARTITION BY sample_id, mate, word)::BIGINT AS n_total,
           sum(observed) OVER (PARTITION BY sample_id, mate, position) AS n_here,
           sum(observed) OVER (PARTITION BY sample_id, mate) AS n_anywhere, n_here / n_anywhere AS q
    FROM tallies QUALIFY observed * n_anywhere > 5 * n_total * n_here
), terms AS (
    SELECT *, lgamma(n_total + 1) - lgamma(k + 1) - lgamma(n_total - k + 1) + k * ln(q) + (n_total - k) * ln(1 - q) AS term,
           max(term) OVER (PARTITION BY sample_id, mate, word, position) AS largest
    FROM (SELECT *, unnest(generate_series(observed, n_total)) AS k FROM in_excess)
), tested AS (
    SELECT sample_id, mate, word, position, n_total, observed, n_total * q AS expected,
           log10(16384 * sum(exp(term - largest))) + max(largest) / ln(10) AS log10_p
    FROM terms GROUP BY ALL
)
SELECT * FROM tested WHERE log10_p < -2
QUALIFY row_number() OVER (PARTITION BY sample_id, mate, word ORDER BY observed DESC, position) = 1
