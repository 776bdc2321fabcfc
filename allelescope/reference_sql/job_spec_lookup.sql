-- with: jobs
SELECT m.run_id, m.manifest_pos, p.entry_id, p.kind, p.batch_size, p.entry_id IS NOT NULL AS found
FROM job_manifest m
LEFT JOIN jobs j ON j.dataset = m.dataset AND j.model = m.model AND j.accession = m.accession
                AND j.assay = coalesce(nullif(m.assay, ''), 'NA')
LEFT JOIN plan_entries p ON p.entry_id = j.first_entry
