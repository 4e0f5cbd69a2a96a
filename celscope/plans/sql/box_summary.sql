SELECT * EXCLUDE (series, fence_lo, fence_hi) FROM selected_boxes WHERE series = 'favorites'
