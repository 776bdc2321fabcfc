SELECT c.dataset, c.model, c.accession, c.assay, c.row_id,
  CASE WHEN c.p.p1 IS NULL OR c.p.p2 IS NULL OR len(c.p.p1) = 0 OR len(c.p.p2) = 0 OR len(c.p.p1) <> len(c.p.p2)
            OR list_bool_or(list_transform(c.p.p1, lambda x: x IS NULL OR isnan(x) OR x <= 0))
            OR list_bool_or(list_transform(c.p.p2, lambda x: x IS NULL OR isnan(x) OR x <= 0)) THEN NULL
       WHEN coalesce(k.kind = 'many_tracks', false)
         THEN log2(list_avg(list_transform(c.p.p2, lambda x: x::DOUBLE))) - log2(list_avg(list_transform(c.p.p1, lambda x: x::DOUBLE)))
       ELSE list_avg(list_transform(c.p.p1, lambda x, i: log2(c.p.p2[i]::DOUBLE) - log2(x::DOUBLE)))
  END AS logfc
FROM current c LEFT JOIN model_conventions k ON k.model = c.model
