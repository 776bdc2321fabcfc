WITH planned AS (SELECT DISTINCT dataset FROM plan_entries)
SELECT dataset, 'no_spec' AS problem FROM planned WHERE dataset NOT IN (SELECT dataset FROM dataset_specs)
UNION ALL
SELECT dataset, 'no_variants' FROM planned WHERE dataset NOT IN (SELECT dataset FROM qtl_variants)
UNION ALL
SELECT p.dataset, 'no_genome' FROM planned p JOIN dataset_specs s ON s.dataset = p.dataset
WHERE s.genome_build NOT IN (SELECT genome_build FROM genome_tiles)
