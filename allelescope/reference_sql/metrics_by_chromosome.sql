-- with: normalized, unfiltered, vs, jobs, current, lf, scores
SELECT dataset, model, accession, assay, chrom, count(*) AS n_variants_scored, count(x) AS n_valid,
  CASE WHEN count(x) >= 3 AND max(rx) > min(rx) AND max(ry) > min(ry)
       THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) ELSE 'NaN'::DOUBLE END AS spearman_signed,
  CASE WHEN count(x) >= 3 AND max(rax) > min(rax) AND max(ray) > min(ray)
       THEN covar_pop(rax, ray) / (stddev_pop(rax) * stddev_pop(ray)) ELSE 'NaN'::DOUBLE END AS spearman_unsigned,
  CASE WHEN count(x) >= 3 AND max(x) > min(x) AND max(y) > min(y)
       THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) ELSE 'NaN'::DOUBLE END AS pearson_signed,
  CASE WHEN count(x) >= 3 AND max(ax) > min(ax) AND max(ay) > min(ay)
       THEN covar_pop(ax, ay) / (stddev_pop(ax) * stddev_pop(ay)) ELSE 'NaN'::DOUBLE END AS pearson_unsigned
FROM (
  SELECT *,
    CASE WHEN x IS NOT NULL THEN rank() OVER (PARTITION BY dataset, model, accession, assay, chrom, x IS NULL ORDER BY x)
      + (count(*) OVER (PARTITION BY dataset, model, accession, assay, chrom, x) - 1) / 2.0 END AS rx,
    CASE WHEN y IS NOT NULL THEN rank() OVER (PARTITION BY dataset, model, accession, assay, chrom, y IS NULL ORDER BY y)
      + (count(*) OVER (PARTITION BY dataset, model, accession, assay, chrom, y) - 1) / 2.0 END AS ry,
    CASE WHEN ax IS NOT NULL THEN rank() OVER (PARTITION BY dataset, model, accession, assay, chrom, ax IS NULL ORDER BY ax)
      + (count(*) OVER (PARTITION BY dataset, model, accession, assay, chrom, ax) - 1) / 2.0 END AS rax,
    CASE WHEN ay IS NOT NULL THEN rank() OVER (PARTITION BY dataset, model, accession, assay, chrom, ay IS NULL ORDER BY ay)
      + (count(*) OVER (PARTITION BY dataset, model, accession, assay, chrom, ay) - 1) / 2.0 END AS ray
  FROM (
    SELECT dataset, model, accession, assay, chrom,
      CASE WHEN ok THEN logfc END AS x, CASE WHEN ok THEN effect_size END AS y,
      CASE WHEN ok THEN abs(logfc) END AS ax, CASE WHEN ok THEN abs(effect_size) END AS ay
    FROM (SELECT *, coalesce(logfc IS NOT NULL AND NOT isnan(logfc) AND effect_size IS NOT NULL
                             AND NOT isnan(effect_size), false) AS ok
          FROM scores)))
GROUP BY ALL
