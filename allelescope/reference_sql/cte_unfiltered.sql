SELECT row_id, dataset, genome_build, chrom, start, upper(allele1) AS allele1, upper(allele2) AS allele2,
       effect_size, pvalue, label, isused, cutoff, label_col
FROM normalized
WHERE coalesce(upper(allele1) IN ('A', 'C', 'G', 'T'), false)
  AND coalesce(upper(allele2) IN ('A', 'C', 'G', 'T'), false)
  AND coalesce(isused, false)
