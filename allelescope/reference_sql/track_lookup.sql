-- with: jobs
SELECT j.dataset, j.model, j.accession, j.assay,
  coalesce(list_sort(list_distinct(list(t.track_index) FILTER (WHERE t.track_index IS NOT NULL))), []::INTEGER[]) AS tracks,
  CAST(count(DISTINCT t.track_index) AS INTEGER) AS n_tracks,
  count(t.track_index) > 0 AS found
FROM jobs j
JOIN model_conventions c ON c.model = j.model AND c.kind = 'many_tracks'
JOIN plan_entries p ON p.entry_id = j.first_entry
LEFT JOIN track_catalog t ON t.model = j.model AND t.accession = j.accession
  AND (nullif(p.assay, '') IS NULL
       OR j.model NOT IN (SELECT model FROM track_catalog WHERE output_type IS NOT NULL)
       OR t.output_type = lower(p.assay))
GROUP BY ALL
