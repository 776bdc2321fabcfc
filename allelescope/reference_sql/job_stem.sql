SELECT run_id, manifest_pos,
  dataset || '__' || model || '__' || accession || '__' || coalesce(nullif(assay, ''), 'NA') AS stem_built,
  coalesce(dataset || '__' || model || '__' || accession || '__' || coalesce(nullif(assay, ''), 'NA') = stem, false) AS matches
FROM job_manifest
