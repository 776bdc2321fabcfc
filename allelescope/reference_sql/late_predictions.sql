WITH p AS (SELECT dataset, model, accession, coalesce(nullif(assay, ''), 'NA') AS assay, row_id, scored_at FROM allele_predictions),
med AS (SELECT dataset, model, accession, assay, count(*) AS n_rows, count(DISTINCT row_id) AS n_lines,
               percentile_disc(0.5) WITHIN GROUP (ORDER BY scored_at) AS median_t FROM p GROUP BY ALL)
SELECT m.dataset, m.model, m.accession, m.assay, m.n_rows, m.n_rows - m.n_lines AS n_superseded,
  (SELECT count(*) FROM p WHERE p.dataset = m.dataset AND p.model = m.model AND p.accession = m.accession
     AND p.assay = m.assay AND p.scored_at > m.median_t + INTERVAL 7 DAY) AS n_late
FROM med m
