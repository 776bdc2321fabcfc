-- with: normalized, unfiltered, vs, jobs, current, lf, usable
SELECT dataset, accession, assay, model, count(*) AS n_shared,
  CASE WHEN count(*) >= 3 AND max(rx) > min(rx) AND max(ry) > min(ry)
       THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) ELSE 'NaN'::DOUBLE END AS spearman_signed,
  CASE WHEN count(*) >= 3 AND max(rax) > min(rax) AND max(ray) > min(ray)
       THEN covar_pop(rax, ray) / (stddev_pop(rax) * stddev_pop(ray)) ELSE 'NaN'::DOUBLE END AS spearman_unsigned,
  CASE WHEN count(*) >= 3 AND max(x) > min(x) AND max(y) > min(y)
       THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) ELSE 'NaN'::DOUBLE END AS pearson_signed,
  CASE WHEN count(*) >= 3 AND max(ax) > min(ax) AND max(ay) > min(ay)
       THEN covar_pop(ax, ay) / (stddev_pop(ax) * stddev_pop(ay)) ELSE 'NaN'::DOUBLE END AS pearson_unsigned
FROM (
  SELECT *,
    rank() OVER (PARTITION BY dataset, accession, assay, model ORDER BY x)
      + (count(*) OVER (PARTITION BY dataset, accession, assay, model, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY dataset, accession, assay, model ORDER BY y)
      + (count(*) OVER (PARTITION BY dataset, accession, assay, model, y) - 1) / 2.0 AS ry,
    rank() OVER (PARTITION BY dataset, accession, assay, model ORDER BY ax)
      + (count(*) OVER (PARTITION BY dataset, accession, assay, model, ax) - 1) / 2.0 AS rax,
    rank() OVER (PARTITION BY dataset, accession, assay, model ORDER BY ay)
      + (count(*) OVER (PARTITION BY dataset, accession, assay, model, ay) - 1) / 2.0 AS ray
  FROM (
    SELECT *, abs(x) AS ax, abs(y) AS ay FROM (
      SELECT a.dataset, a.accession, a.assay, a.model, a.row_id, a.logfc AS x, avg(b.logfc ORDER BY b.model) AS y
      FROM usable a JOIN usable b USING (dataset, accession, assay, row_id)
      WHERE a.model <> b.model
      GROUP BY a.dataset, a.accession, a.assay, a.model, a.row_id, a.logfc)))
GROUP BY ALL
