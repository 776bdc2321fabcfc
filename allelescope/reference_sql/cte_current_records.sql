SELECT run_id, file_name, arg_max(content, modified_at) AS content FROM result_records GROUP BY ALL
