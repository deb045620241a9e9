-- uses: sheet_header_values
SELECT sheet_id, file_name, received_at,
       max(value) FILTER (header_key = 'ProjectID') AS project_id,
       max(value) FILTER (header_key = 'PipelineName') AS pipeline_name,
       max(value) FILTER (header_key = 'PipelineVersion') AS pipeline_version,
       max(value) FILTER (header_key = 'PipelineProfile') AS profile,
       max(value) FILTER (header_key = 'Species') AS sheet_species,
       max(value) FILTER (header_key = 'PairedEnd') AS paired_end,
       max(value) FILTER (header_key = 'Strandness') AS sheet_strandness,
       max(value) FILTER (header_key = 'SharedFlowCell') AS shared_flowcell
FROM sheet_header_values JOIN sample_sheets USING (sheet_id)
GROUP BY ALL
