SELECT sample_id, project_id, coalesce(rin, 'Ej tillgänglig') AS rin, coalesce(dv200, 'Ej tillgänglig') AS dv200,
       coalesce(concentration || ' ng/ul', 'Ej tillgänglig') AS concentration,
       coalesce(strftime(arrived_on, '%Y-%m-%d'), 'Ej tillgänglig') AS arrival_date
FROM libraries
