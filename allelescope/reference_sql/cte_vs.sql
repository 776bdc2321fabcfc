SELECT * FROM unfiltered
WHERE (cutoff IS NULL OR coalesce(pvalue IS NOT NULL AND NOT isnan(pvalue) AND pvalue >= 0 AND pvalue <= 1
                                  AND (pvalue = 0 OR -log10(pvalue) > cutoff), false))
  AND (label_col IS NULL OR coalesce(label = 1, false))
