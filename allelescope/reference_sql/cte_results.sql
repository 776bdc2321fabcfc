SELECT run_id, file_name,
  json_extract_string(content, '$.dataset') AS dataset,
  json_extract_string(content, '$.model') AS model,
  json_extract_string(content, '$.accession') AS accession,
  json_extract_string(content, '$.assay') AS assay,
  TRY_CAST(json_extract_string(content, '$.n_variants_scored') AS BIGINT) AS n_variants_scored,
  TRY_CAST(json_extract_string(content, '$.spearman_signed') AS DOUBLE) AS spearman_signed,
  TRY_CAST(json_extract_string(content, '$.spearman_unsigned') AS DOUBLE) AS spearman_unsigned,
  TRY_CAST(json_extract_string(content, '$.pearson_signed') AS DOUBLE) AS pearson_signed,
  TRY_CAST(json_extract_string(content, '$.pearson_unsigned') AS DOUBLE) AS pearson_unsigned,
  TRY_CAST(json_extract_string(content, '$.wall_time_seconds') AS DOUBLE) AS wall_time_seconds,
  json_extract_string(content, '$.status') AS status,
  json_extract_string(content, '$.error_message') AS error_message,
  json_extract_string(content, '$.started_utc') AS started_utc
FROM current_records
WHERE json_valid(content) AND json_type(content::JSON) = 'OBJECT'
