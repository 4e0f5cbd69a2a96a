SELECT point::INT AS point, lo * pow(hi / lo, point / 99) AS members, intercept + slope * log10(members) AS score
FROM (
    SELECT regr_slope(score, log10(members)) AS slope, regr_intercept(score, log10(members)) AS intercept,
           min(members) AS lo, max(members) AS hi
    FROM selected_titles
    WHERE members > 0
    HAVING lo < hi
), range(100) AS grid(point)
