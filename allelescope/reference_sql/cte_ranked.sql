SELECT *,
  rank() OVER (PARTITION BY dataset, model, accession, assay ORDER BY x)
    + (count(*) OVER (PARTITION BY dataset, model, accession, assay, x) - 1) / 2.0 AS rx,
  rank() OVER (PARTITION BY dataset, model, accession, assay ORDER BY y)
    + (count(*) OVER (PARTITION BY dataset, model, accession, assay, y) - 1) / 2.0 AS ry,
  rank() OVER (PARTITION BY dataset, model, accession, assay ORDER BY ax)
    + (count(*) OVER (PARTITION BY dataset, model, accession, assay, ax) - 1) / 2.0 AS rax,
  rank() OVER (PARTITION BY dataset, model, accession, assay ORDER BY ay)
    + (count(*) OVER (PARTITION BY dataset, model, accession, assay, ay) - 1) / 2.0 AS ray
FROM (SELECT dataset, model, accession, assay, logfc AS x, effect_size AS y, abs(logfc) AS ax, abs(effect_size) AS ay
      FROM scores WHERE logfc IS NOT NULL AND NOT isnan(logfc) AND effect_size IS NOT NULL AND NOT isnan(effect_size))
