SELECT c.dataset, c.model, c.accession, c.assay, c.n AS n_variants_scored, coalesce(m.n_valid, 0) AS n_valid,
  coalesce(m.spearman_signed, 'NaN'::DOUBLE) AS spearman_signed,
  coalesce(m.spearman_unsigned, 'NaN'::DOUBLE) AS spearman_unsigned,
  coalesce(m.pearson_signed, 'NaN'::DOUBLE) AS pearson_signed,
  coalesce(m.pearson_unsigned, 'NaN'::DOUBLE) AS pearson_unsigned
FROM (SELECT dataset, model, accession, assay, count(*) AS n FROM scores GROUP BY ALL) c
LEFT JOIN (
  SELECT dataset, model, accession, assay, count(*) AS n_valid,
    CASE WHEN count(*) >= 3 AND max(rx) > min(rx) AND max(ry) > min(ry)
         THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) ELSE 'NaN'::DOUBLE END AS spearman_signed,
    CASE WHEN count(*) >= 3 AND max(rax) > min(rax) AND max(ray) > min(ray)
         THEN covar_pop(rax, ray) / (stddev_pop(rax) * stddev_pop(ray)) ELSE 'NaN'::DOUBLE END AS spearman_unsigned,
    CASE WHEN count(*) >= 3 AND max(x) > min(x) AND max(y) > min(y)
         THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) ELSE 'NaN'::DOUBLE END AS pearson_signed,
    CASE WHEN count(*) >= 3 AND max(ax) > min(ax) AND max(ay) > min(ay)
         THEN covar_pop(ax, ay) / (stddev_pop(ax) * stddev_pop(ay)) ELSE 'NaN'::DOUBLE END AS pearson_unsigned
  FROM ranked GROUP BY ALL) m
USING (dataset, model, accession, assay)
