-- with: current_records, results
SELECT run_id, regexp_replace(file_name, '\.result\.json$', '') AS stem, error_message FROM results WHERE status = 'error'
