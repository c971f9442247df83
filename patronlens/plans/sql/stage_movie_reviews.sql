SELECT cid AS user_id, CASE WHEN list_contains(CASE WHEN review_str IS NULL THEN NULL
              WHEN review_str = '' THEN ['']
              WHEN regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END, 'good') THEN 1 ELSE 0 END AS positive_review, id_review AS review_id FROM movie_review
