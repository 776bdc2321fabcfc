-- with: normalized, unfiltered, vs, jobs, current, lf, scores
SELECT j.dataset, j.model, j.accession, j.assay,
  coalesce(n.n_set, 0) AS n_set, coalesce(s.n_scored, 0) AS n_scored, coalesce(s.n_null, 0) AS n_null_logfc,
  coalesce(n.n_set, 0) - coalesce(s.n_scored, 0) AS n_missing
FROM jobs j
LEFT JOIN (SELECT dataset, count(*) AS n_set FROM vs GROUP BY ALL) n ON n.dataset = j.dataset
LEFT JOIN (SELECT dataset, model, accession, assay, count(*) AS n_scored, count(*) FILTER (WHERE logfc IS NULL) AS n_null
           FROM scores GROUP BY ALL) s
  ON s.dataset = j.dataset AND s.model = j.model AND s.accession = j.accession AND s.assay = j.assay
