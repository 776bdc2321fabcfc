-- with: normalized, unfiltered, vs, jobs, current, lf, usable
SELECT u.dataset, u.accession, u.assay, u.row_id, v.chrom, v.start, count(*) AS n_models,
  avg(u.logfc) AS mean_logfc, stddev_pop(u.logfc) AS sd_logfc, min(u.logfc) AS min_logfc, max(u.logfc) AS max_logfc
FROM usable u
JOIN (SELECT DISTINCT dataset, row_id, chrom, start FROM vs) v USING (dataset, row_id)
GROUP BY ALL
