-- with: current_records, results
SELECT run_id, count(*) AS n_total, count(*) FILTER (WHERE status = 'success') AS n_success,
       count(*) FILTER (WHERE status = 'error') AS n_error
FROM results GROUP BY ALL
