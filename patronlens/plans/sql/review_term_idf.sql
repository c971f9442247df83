WITH latest AS (
    SELECT id_review AS review_id,
           arg_max_null(cid, (landed_at, source_file, coalesce(review_str, ''), review_str IS NOT NULL, coalesce(cid, -9223372036854775808), cid IS NOT NULL)) AS user_id,
           arg_max_null(review_str, (landed_at, source_file, coalesce(review_str, ''), review_str IS NOT NULL, coalesce(cid, -9223372036854775808), cid IS NOT NULL)) AS review_str,
           max(landed_at) AS landed_at,
           count(*) AS versions
    FROM movie_review GROUP BY id_review
),
sw AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words),
docs AS (SELECT review_id, CASE WHEN review_str IS NULL THEN NULL
              WHEN review_str = '' THEN ['']
              WHEN regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens FROM latest WHERE review_str IS NOT NULL),
n AS (SELECT count(*) AS n FROM docs),
w AS (SELECT DISTINCT review_id, unnest(list_filter(tokens, lambda x: NOT list_contains(sw.words, x))) AS word FROM docs, sw)
SELECT word, count(*) AS doc_freq, ln((any_value(n.n) + 1.0) / (count(*) + 1.0)) AS idf FROM w, n WHERE word <> '' GROUP BY word
