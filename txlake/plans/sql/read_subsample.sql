-- uses: drawn_reads
SELECT * FROM drawn_reads WHERE draw_no <= 100
