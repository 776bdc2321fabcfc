-- with: jobs
SELECT j.dataset, j.model, j.accession, j.assay,
  coalesce(c.display_name, j.model) || ' ' ||
  CASE WHEN regexp_full_match(j.accession, '[A-Z0-9]+') THEN j.accession
       ELSE upper(substr(j.accession, 1, 1)) || lower(substr(j.accession, 2)) END ||
  CASE WHEN j.assay = 'NA' THEN '' ELSE ' (' || j.assay || ')' END AS label
FROM jobs j LEFT JOIN model_conventions c ON c.model = j.model
