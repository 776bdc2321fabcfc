-- with: current_records, results
SELECT run_id, dataset, model, accession, assay, pearson_signed FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, dataset ORDER BY pearson_signed DESC, model, accession, assay) AS rn
  FROM results WHERE status = 'success' AND pearson_signed IS NOT NULL AND NOT isnan(pearson_signed))
WHERE rn = 1
