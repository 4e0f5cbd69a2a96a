SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, column_name, count(*) AS fetches,
       count(*) - count(value) AS missing, 100 * missing / fetches AS missing_pct
FROM (SELECT DISTINCT * FROM detail_feed WHERE NOT removed)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (score, year, year_clean, episodes, members, favorites))
GROUP BY 1, 2
