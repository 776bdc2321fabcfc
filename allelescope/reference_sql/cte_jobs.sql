SELECT dataset, model, accession, coalesce(nullif(assay, ''), 'NA') AS assay, min(entry_id) AS first_entry
FROM plan_entries GROUP BY ALL
