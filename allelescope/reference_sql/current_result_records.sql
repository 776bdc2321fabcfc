SELECT run_id, file_name, arg_max(record_id, modified_at) AS record_id, max(modified_at) AS modified_at,
       arg_max(content, modified_at) AS content
FROM result_records GROUP BY ALL
