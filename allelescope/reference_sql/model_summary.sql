-- with: current_records, results
SELECT run_id, model, count(*) AS n_jobs, count(*) FILTER (WHERE status = 'success') AS n_success,
  avg(spearman_signed) FILTER (WHERE status = 'success' AND NOT isnan(spearman_signed)) AS mean_spearman_signed,
  avg(pearson_signed) FILTER (WHERE status = 'success' AND NOT isnan(pearson_signed)) AS mean_pearson_signed,
  avg(spearman_unsigned) FILTER (WHERE status = 'success' AND NOT isnan(spearman_unsigned)) AS mean_spearman_unsigned,
  avg(pearson_unsigned) FILTER (WHERE status = 'success' AND NOT isnan(pearson_unsigned)) AS mean_pearson_unsigned
FROM results GROUP BY ALL
