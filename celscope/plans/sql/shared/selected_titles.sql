-- The titles that pass the default filters.
SELECT c.*
FROM whole_catalog c
JOIN default_bounds ON score BETWEEN score_min AND score_max AND year_clean BETWEEN year_min AND year_max
