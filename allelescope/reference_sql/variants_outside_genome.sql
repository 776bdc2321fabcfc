-- with: normalized, unfiltered, vs
SELECT v.row_id, v.dataset, v.chrom, v.start,
  CASE WHEN NOT EXISTS (SELECT 1 FROM genome_tiles g2 WHERE g2.genome_build = v.genome_build AND g2.chrom = v.chrom)
       THEN 'unknown_chrom' ELSE 'beyond_end' END AS reason
FROM vs v
WHERE NOT EXISTS (SELECT 1 FROM genome_tiles g WHERE g.genome_build = v.genome_build AND g.chrom = v.chrom
                  AND g.tile = floor(v.start / 2000))
