-- with: current_records, results
SELECT stem, run_id,
  lag(run_id) OVER w AS previous_run_id,
  n_variants_scored, spearman_signed, spearman_unsigned, pearson_signed, pearson_unsigned,
  n_variants_scored - lag(n_variants_scored) OVER w AS delta_n_variants_scored,
  spearman_signed - lag(spearman_signed) OVER w AS delta_spearman_signed,
  spearman_unsigned - lag(spearman_unsigned) OVER w AS delta_spearman_unsigned,
  pearson_signed - lag(pearson_signed) OVER w AS delta_pearson_signed,
  pearson_unsigned - lag(pearson_unsigned) OVER w AS delta_pearson_unsigned
FROM (SELECT *, regexp_replace(file_name, '\.result\.json$', '') AS stem FROM results WHERE status = 'success')
WINDOW w AS (PARTITION BY stem ORDER BY started_utc ASC NULLS FIRST, run_id ASC NULLS FIRST)
