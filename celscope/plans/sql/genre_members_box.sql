SELECT series AS genre, * EXCLUDE (series, fence_lo, fence_hi) FROM genre_boxes
