-- uses: entry_alignments
-- For the steps listed after it, this takes the place of the table of the same name.
SELECT * FROM entry_alignments
