-- uses: subtype_consensus
SELECT sample_id, coalesce(report_main, 'Ej tillgänglig') AS main_subtype,
       if(report_subtype LIKE '%Uro%', report_subtype, '-') AS subclass,
       CASE grade WHEN 'grad 3' THEN 'Grad 3' WHEN 'ej grad 3' THEN 'Ej Grad 3' ELSE 'Ej tillgänglig' END AS grade
FROM subtype_consensus
