-- with: normalized, unfiltered, vs, jobs
SELECT j.dataset, j.model, j.accession, j.assay, v.chrom, count(*) AS n_variants
FROM jobs j JOIN vs v ON v.dataset = j.dataset GROUP BY ALL
