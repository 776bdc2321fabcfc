-- with: normalized, unfiltered, vs
SELECT row_id, dataset, genome_build, chrom, start, allele1, allele2, effect_size, pvalue, label, isused FROM vs
