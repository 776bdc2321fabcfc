-- with: current, lf
SELECT dataset, model, accession, assay, row_id, logfc FROM lf
