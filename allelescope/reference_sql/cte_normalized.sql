SELECT q.row_id, q.dataset, s.genome_build,
  CASE s.chrom_col WHEN 'var_chr' THEN q.var_chr END AS chrom,
  CASE s.pos_col WHEN 'var_pos_hg38' THEN q.var_pos_hg38 WHEN 'var_pos_hg19' THEN q.var_pos_hg19 END - 1 AS start,
  CASE s.allele1_col WHEN 'var_allele1' THEN q.var_allele1 WHEN 'var_allele2' THEN q.var_allele2
    WHEN 'allele1' THEN q.allele1 WHEN 'allele2' THEN q.allele2
    WHEN 'var_postallele' THEN q.var_postallele WHEN 'var_altallele' THEN q.var_altallele END AS allele1,
  CASE s.allele2_col WHEN 'var_allele1' THEN q.var_allele1 WHEN 'var_allele2' THEN q.var_allele2
    WHEN 'allele1' THEN q.allele1 WHEN 'allele2' THEN q.allele2
    WHEN 'var_postallele' THEN q.var_postallele WHEN 'var_altallele' THEN q.var_altallele END AS allele2,
  CASE s.effect_col WHEN 'obs_beta' THEN q.obs_beta WHEN 'obs_meanlog2fc' THEN q.obs_meanlog2fc
    WHEN 'obs_estimate' THEN q.obs_estimate WHEN 'obs_chiplogratio' THEN q.obs_chiplogratio END AS effect_size,
  CASE s.pvalue_col WHEN 'obs_pval' THEN q.obs_pval WHEN 'obs_z_score_fixed' THEN q.obs_z_score_fixed END AS pvalue,
  CASE s.label_col WHEN 'obs_label' THEN q.obs_label END AS label,
  CASE WHEN lower(trim(CASE s.isused_col WHEN 'var_isused' THEN q.var_isused END)) IN ('1', 't', 'true', 'y', 'yes') THEN true
       WHEN lower(trim(CASE s.isused_col WHEN 'var_isused' THEN q.var_isused END)) IN ('0', 'f', 'false', 'n', 'no') THEN false
  END AS isused,
  CASE WHEN s.cutoff_neglog10p IS NULL OR isnan(s.cutoff_neglog10p) THEN NULL ELSE s.cutoff_neglog10p END AS cutoff,
  s.label_col
FROM qtl_variants q JOIN dataset_specs s ON s.dataset = q.dataset
