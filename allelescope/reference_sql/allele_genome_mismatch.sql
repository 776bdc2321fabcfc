-- with: normalized, unfiltered, vs
SELECT v.row_id, v.dataset, v.chrom, v.start, v.allele1, v.allele2,
       upper(substr(g.seq, CAST(v.start - 2000 * g.tile + 1 AS INTEGER), 1)) AS genome_base
FROM vs v JOIN genome_tiles g ON g.genome_build = v.genome_build AND g.chrom = v.chrom AND g.tile = floor(v.start / 2000)
WHERE upper(substr(g.seq, CAST(v.start - 2000 * g.tile + 1 AS INTEGER), 1)) <> v.allele1
