-- uses: present_fastq
SELECT * FROM expected_fastq ANTI JOIN present_fastq USING (project_id, file_name)
