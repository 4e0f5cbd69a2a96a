-- The non-null values of the selected titles in the columns whose distribution is reported.
UNPIVOT (SELECT score, favorites, total_watch_time_hours FROM selected_titles)
ON COLUMNS(*) INTO NAME series VALUE x
