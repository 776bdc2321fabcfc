-- with: normalized
SELECT row_id, dataset, genome_build, chrom, start, allele1, allele2, effect_size, pvalue, label, isused FROM normalized
WHERE label_col IS NULL OR coalesce(label = 1, false)
