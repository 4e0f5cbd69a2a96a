SELECT CASE WHEN score IS NULL THEN 'unscored'
            WHEN score NOT BETWEEN score_min AND score_max THEN 'score out of range'
            WHEN year_clean IS NULL THEN 'undated'
            WHEN year_clean NOT BETWEEN year_min AND year_max THEN 'year out of range'
            ELSE 'selected' END AS outcome,
       count(*) AS titles, sum(members) AS total_members
FROM all_titles, default_bounds
GROUP BY outcome
