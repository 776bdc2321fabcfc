-- with: current_records, results
SELECT m.run_id, m.manifest_pos, m.stem, m.job_id FROM job_manifest m
WHERE NOT EXISTS (SELECT 1 FROM results r WHERE r.run_id = m.run_id AND r.file_name = m.stem || '.result.json')
