SELECT dataset, model, accession, coalesce(nullif(assay, ''), 'NA') AS assay, row_id,
       arg_max({'p1': pred_allele1, 'p2': pred_allele2, 't': scored_at}, scored_at) AS p
FROM allele_predictions GROUP BY ALL
