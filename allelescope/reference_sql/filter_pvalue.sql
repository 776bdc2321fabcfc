-- with: normalized
SELECT row_id, dataset, genome_build, chrom, start, allele1, allele2, effect_size, pvalue, label, isused FROM normalized
WHERE cutoff IS NULL OR coalesce(pvalue IS NOT NULL AND NOT isnan(pvalue) AND pvalue >= 0 AND pvalue <= 1
                                 AND (pvalue = 0 OR -log10(pvalue) > cutoff), false)
