SELECT request_id, CASE sort_label WHEN 'Best Match' THEN 'best_match' WHEN 'Rating' THEN 'rating'
                  WHEN 'Review Count' THEN 'review_count' END AS sort_key FROM search_forms
