SELECT j.dataset, j.model, j.accession, j.assay, v.row_id, v.chrom, v.start, v.allele1, v.allele2,
       v.effect_size, lf.logfc
FROM jobs j JOIN vs v ON v.dataset = j.dataset
JOIN lf ON lf.dataset = j.dataset AND lf.model = j.model AND lf.accession = j.accession
       AND lf.assay = j.assay AND lf.row_id = v.row_id
