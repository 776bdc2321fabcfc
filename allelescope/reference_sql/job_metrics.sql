-- with: normalized, unfiltered, vs, jobs, current, lf, scores, ranked, metrics
SELECT dataset, model, accession, assay, n_variants_scored, spearman_signed, spearman_unsigned, pearson_signed, pearson_unsigned
FROM metrics
