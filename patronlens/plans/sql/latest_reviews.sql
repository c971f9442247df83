WITH latest AS (
    SELECT id_review AS review_id,
           arg_max_null(cid, (landed_at, source_file, coalesce(review_str, ''), review_str IS NOT NULL, coalesce(cid, -9223372036854775808), cid IS NOT NULL)) AS user_id,
           arg_max_null(review_str, (landed_at, source_file, coalesce(review_str, ''), review_str IS NOT NULL, coalesce(cid, -9223372036854775808), cid IS NOT NULL)) AS review_str,
           max(landed_at) AS landed_at,
           count(*) AS versions
    FROM movie_review GROUP BY id_review
)
SELECT review_id, user_id, review_str, CASE WHEN list_contains(CASE WHEN review_str IS NULL THEN NULL
              WHEN review_str = '' THEN ['']
              WHEN regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END, 'good') THEN 1 ELSE 0 END AS positive_review, landed_at, versions FROM latest
