SELECT * FROM libraries WHERE species IN (SELECT species FROM gtf_rows)
