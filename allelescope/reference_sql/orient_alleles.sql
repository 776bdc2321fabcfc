SELECT dataset, allele1_col, allele2_col,
  coalesce(lower(allele1_col) LIKE '%allele2' AND lower(allele2_col) LIKE '%allele1', false) AS swapped
FROM dataset_specs
