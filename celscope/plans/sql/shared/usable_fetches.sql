-- Each fetch that names a title and a time, once.
SELECT DISTINCT * FROM input_rows WHERE title_id IS NOT NULL AND fetched_at IS NOT NULL
