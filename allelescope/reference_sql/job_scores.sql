-- with: normalized, unfiltered, vs, jobs, current, lf, scores
SELECT * FROM scores
