-- with: jobs
SELECT CAST(row_number() OVER (ORDER BY first_entry) - 1 AS INTEGER) AS job_pos, dataset, model, accession, assay,
       dataset || '__' || model || '__' || accession || '__' || assay AS stem
FROM jobs
