SELECT * FROM (VALUES
    ('Uro', 'Urotel-lik'), ('UroA', 'Urotel-lik A'), ('UroB', 'Urotel-lik B'), ('UroC', 'Urotel-lik C'),
    ('GU', 'Genomiskt Instabil'), ('Basal', 'Basal/Skivepitel-lik'), ('Mes', 'Mesenkymal-lik'),
    ('ScNE', 'Neuroendokrin-lik')
) names(class_name, name)
