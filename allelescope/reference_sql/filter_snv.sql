-- with: normalized
SELECT row_id, dataset, genome_build, chrom, start, allele1, allele2, effect_size, pvalue, label, isused FROM normalized
WHERE coalesce(upper(allele1) IN ('A', 'C', 'G', 'T'), false) AND coalesce(upper(allele2) IN ('A', 'C', 'G', 'T'), false)
