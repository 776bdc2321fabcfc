-- with: normalized, unfiltered, vs
, gc AS (
  SELECT v.dataset, v.effect_size,
    round(log2(1 + length(regexp_replace(upper(substr(g.seq, 1, o - 1) || v.allele2 || substr(g.seq, o + 1)), '[^GC]', '', 'g')))
        - log2(1 + length(regexp_replace(upper(substr(g.seq, 1, o - 1) || v.allele1 || substr(g.seq, o + 1)), '[^GC]', '', 'g'))), 9) AS logfc
  FROM (SELECT *, CAST(start - 2000 * floor(start / 2000) + 1 AS INTEGER) AS o FROM vs) v
  JOIN genome_tiles g ON g.genome_build = v.genome_build AND g.chrom = v.chrom AND g.tile = floor(v.start / 2000)),
valid AS (SELECT dataset, logfc AS x, effect_size AS y, abs(logfc) AS ax, abs(effect_size) AS ay FROM gc
          WHERE logfc IS NOT NULL AND NOT isnan(logfc) AND effect_size IS NOT NULL AND NOT isnan(effect_size)),
r AS (SELECT *,
  rank() OVER (PARTITION BY dataset ORDER BY x) + (count(*) OVER (PARTITION BY dataset, x) - 1) / 2.0 AS rx,
  rank() OVER (PARTITION BY dataset ORDER BY y) + (count(*) OVER (PARTITION BY dataset, y) - 1) / 2.0 AS ry,
  rank() OVER (PARTITION BY dataset ORDER BY ax) + (count(*) OVER (PARTITION BY dataset, ax) - 1) / 2.0 AS rax,
  rank() OVER (PARTITION BY dataset ORDER BY ay) + (count(*) OVER (PARTITION BY dataset, ay) - 1) / 2.0 AS ray FROM valid)
SELECT c.dataset, c.n AS n_variants_scored,
  coalesce(m.ss, 'NaN'::DOUBLE) AS spearman_signed, coalesce(m.su, 'NaN'::DOUBLE) AS spearman_unsigned,
  coalesce(m.ps, 'NaN'::DOUBLE) AS pearson_signed, coalesce(m.pu, 'NaN'::DOUBLE) AS pearson_unsigned
FROM (SELECT dataset, count(*) AS n FROM gc GROUP BY ALL) c LEFT JOIN (
  SELECT dataset,
    CASE WHEN count(*) >= 3 AND max(rx) > min(rx) AND max(ry) > min(ry) THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS ss,
    CASE WHEN count(*) >= 3 AND max(rax) > min(rax) AND max(ray) > min(ray) THEN covar_pop(rax, ray) / (stddev_pop(rax) * stddev_pop(ray)) END AS su,
    CASE WHEN count(*) >= 3 AND max(x) > min(x) AND max(y) > min(y) THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS ps,
    CASE WHEN count(*) >= 3 AND max(ax) > min(ax) AND max(ay) > min(ay) THEN covar_pop(ax, ay) / (stddev_pop(ax) * stddev_pop(ay)) END AS pu
  FROM r GROUP BY ALL) m USING (dataset)
