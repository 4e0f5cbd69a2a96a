-- The ranges that the filters start from. Scores round as the decimals they were written as.
SELECT round(coalesce(min(score), 0)::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS score_min,
       round(coalesce(max(score), 10)::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS score_max,
       trunc(coalesce(min(year_clean), 1960))::BIGINT AS year_min,
       trunc(coalesce(max(year_clean), 2026))::BIGINT AS year_max
FROM all_titles
