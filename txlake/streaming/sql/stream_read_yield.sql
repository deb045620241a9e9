SELECT sample_id, to_timestamp(floor(epoch(sequenced_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (sound) AS n_reads, count(*) FILTER (sound IS NOT TRUE) AS n_rejected,
       sum(if(sound, length(seq), 0))::BIGINT AS n_bases,
       sum(if(sound, len(list_filter(string_split(qual, ''), lambda c: ascii(c) - 33 >= 30)), 0))::BIGINT AS n_q30_bases
FROM (SELECT DISTINCT *, seq <> '' AND length(seq) = length(qual) AS sound FROM fastq_reads)
GROUP BY sample_id, hour_start
