-- with: current
SELECT dataset, model, accession, assay, row_id, p.p1 AS pred_allele1, p.p2 AS pred_allele2, p.t AS scored_at FROM current
