WITH sw AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words),
t AS (SELECT id_review AS review_id, CASE WHEN review_str IS NULL THEN NULL
              WHEN review_str = '' THEN ['']
              WHEN regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens FROM movie_review)
SELECT review_id, list_filter(tokens, lambda x: NOT list_contains(sw.words, x)) AS words, CAST(len(tokens) AS INTEGER) AS n_tokens,
       CAST(len(list_filter(tokens, lambda x: NOT list_contains(sw.words, x))) AS INTEGER) AS n_words
FROM t, sw
