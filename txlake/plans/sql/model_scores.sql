-- uses: tested_rules
SELECT sample_id, classifier, sum(if(tpm_a > tpm_b, score, 0)) / nullif(sum(score), 0) AS value,
       list_position(['Uro', 'GU', 'Basal', 'Mes', 'ScNE', 'UroA', 'UroB', 'UroC'], classifier) AS model_no
FROM tested_rules
WHERE kept
GROUP BY sample_id, classifier
HAVING value IS NOT NULL
