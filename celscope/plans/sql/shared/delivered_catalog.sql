-- The details records of sound deliveries, each with its stats record from the same delivery.
SELECT d.delivery_id, d.received_at, d.title_id, s.record_no IS NOT NULL AS has_stats, d.title, d.type, d.score,
       d.members, s.on_hold, s.total, d.year_clean, d.genres_list, d.primary_studio, s.completion_ratio
FROM delivered_details d
LEFT JOIN (SELECT * FROM delivered_stats WHERE side = 'stats') s
  ON s.delivery_id = d.delivery_id AND s.title_id IS NOT DISTINCT FROM d.title_id
WHERE d.side = 'details' AND d.delivery_id IN (SELECT delivery_id FROM delivery_verdicts WHERE sound)
