-- with: normalized, unfiltered, vs
, matched AS (
  SELECT v.dataset, o.dataset AS other, v.row_id, any_value(v.effect_size) AS y,
    avg(CASE WHEN o.allele1 = v.allele1 THEN o.effect_size ELSE -o.effect_size END) AS x
  FROM vs v JOIN unfiltered o ON o.dataset <> v.dataset AND o.genome_build = v.genome_build
    AND o.chrom = v.chrom AND o.start = v.start
    AND ((o.allele1 = v.allele1 AND o.allele2 = v.allele2) OR (o.allele1 = v.allele2 AND o.allele2 = v.allele1))
  WHERE v.allele1 <> v.allele2 AND o.effect_size IS NOT NULL AND NOT isnan(o.effect_size)
  GROUP BY ALL),
valid AS (SELECT *, abs(x) AS ax, abs(y) AS ay FROM matched WHERE y IS NOT NULL AND NOT isnan(y)),
places AS (
  SELECT *,
    rank() OVER (PARTITION BY dataset, other ORDER BY x) + (count(*) OVER (PARTITION BY dataset, other, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY dataset, other ORDER BY y) + (count(*) OVER (PARTITION BY dataset, other, y) - 1) / 2.0 AS ry,
    rank() OVER (PARTITION BY dataset, other ORDER BY ax) + (count(*) OVER (PARTITION BY dataset, other, ax) - 1) / 2.0 AS rax,
    rank() OVER (PARTITION BY dataset, other ORDER BY ay) + (count(*) OVER (PARTITION BY dataset, other, ay) - 1) / 2.0 AS ray
  FROM valid),
r AS (
  SELECT dataset, other, count(*) AS n, corr(rx, ry) AS s, corr(rax, ray) AS su, corr(x, y) AS p, corr(ax, ay) AS pu
  FROM places GROUP BY ALL)
SELECT m.dataset, m.other, m.n_matched,
  coalesce(CASE WHEN r.n >= 3 THEN r.s END, 'NaN'::DOUBLE) AS spearman_signed,
  coalesce(CASE WHEN r.n >= 3 THEN r.su END, 'NaN'::DOUBLE) AS spearman_unsigned,
  coalesce(CASE WHEN r.n >= 3 THEN r.p END, 'NaN'::DOUBLE) AS pearson_signed,
  coalesce(CASE WHEN r.n >= 3 THEN r.pu END, 'NaN'::DOUBLE) AS pearson_unsigned
FROM (SELECT dataset, other, count(*) AS n_matched FROM matched GROUP BY ALL) m LEFT JOIN r USING (dataset, other)
