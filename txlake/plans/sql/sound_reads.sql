SELECT * FROM fastq_reads WHERE seq <> '' AND length(seq) = length(qual)
