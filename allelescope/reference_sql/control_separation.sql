-- with: normalized, unfiltered, vs, jobs, current, lf
, ruled AS (
  SELECT dataset FROM dataset_specs
  WHERE (cutoff_neglog10p IS NOT NULL AND NOT isnan(cutoff_neglog10p)) OR label_col IS NOT NULL),
tested AS (
  SELECT j.*, abs(lf.logfc) AS score, u.row_id IN (SELECT row_id FROM vs) AS hit
  FROM jobs j JOIN unfiltered u ON u.dataset = j.dataset
  JOIN lf ON lf.dataset = j.dataset AND lf.model = j.model AND lf.accession = j.accession
    AND lf.assay = j.assay AND lf.row_id = u.row_id
  WHERE lf.logfc IS NOT NULL AND NOT isnan(lf.logfc)
    AND (u.cutoff IS NULL OR (u.pvalue IS NOT NULL AND NOT isnan(u.pvalue)))
    AND (u.label_col IS NULL OR u.label IS NOT NULL)),
steps AS (
  SELECT dataset, model, accession, assay, score, count(*) FILTER (hit) AS p, count(*) FILTER (NOT hit) AS n
  FROM tested GROUP BY ALL),
running AS (
  SELECT *, sum(p) OVER w AS ps, sum(n) OVER w AS ns,
    sum(p) OVER (PARTITION BY dataset, model, accession, assay) AS all_p,
    sum(n) OVER (PARTITION BY dataset, model, accession, assay) AS all_n
  FROM steps WINDOW w AS (PARTITION BY dataset, model, accession, assay ORDER BY score DESC)),
curves AS (
  SELECT dataset, model, accession, assay, max(all_p) AS n_positive, max(all_n) AS n_negative,
    sum(p * (all_n - ns + n / 2.0)) AS won, sum(p * (ps / (ps + ns))) AS precisions
  FROM running GROUP BY ALL)
SELECT j.dataset, j.model, j.accession, j.assay,
  coalesce(c.n_positive, 0)::BIGINT AS n_positive, coalesce(c.n_negative, 0)::BIGINT AS n_negative,
  CASE WHEN c.n_positive > 0 AND c.n_negative > 0 THEN c.won / c.n_positive / c.n_negative ELSE 'NaN'::DOUBLE END AS auroc,
  CASE WHEN c.n_positive > 0 AND c.n_negative > 0 THEN c.precisions / c.n_positive ELSE 'NaN'::DOUBLE END AS average_precision
FROM jobs j SEMI JOIN ruled USING (dataset) LEFT JOIN curves c USING (dataset, model, accession, assay)
