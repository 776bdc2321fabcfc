SELECT DISTINCT l.dataset, l.model, l.accession, l.assay, l.row_id, l.logfc
FROM lf l JOIN jobs j USING (dataset, model, accession, assay)
WHERE l.logfc IS NOT NULL AND NOT isnan(l.logfc)
  AND EXISTS (SELECT 1 FROM vs v WHERE v.dataset = l.dataset AND v.row_id = l.row_id)
