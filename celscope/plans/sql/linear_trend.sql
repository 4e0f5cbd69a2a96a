SELECT point::INT AS point, lo + point * (hi - lo) / 99 AS completion_ratio,
       intercept + slope * (lo + point * (hi - lo) / 99) AS score
FROM (
    SELECT regr_slope(score, completion_ratio) AS slope, regr_intercept(score, completion_ratio) AS intercept,
           min(completion_ratio) AS lo, max(completion_ratio) AS hi
    FROM selected_titles
    HAVING lo < hi
), range(100) AS grid(point)
