SELECT title_id, title, score, if(score < fence_lo, 'low', 'high') AS side,
       if(score < fence_lo, fence_lo, fence_hi) AS fence
FROM selected_titles
JOIN selected_boxes ON series = 'score' AND score NOT BETWEEN fence_lo AND fence_hi
