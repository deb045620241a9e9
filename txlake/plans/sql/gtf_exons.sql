-- uses: gtf_features
SELECT * EXCLUDE (feature, housekeeping) FROM gtf_features WHERE feature = 'exon'
