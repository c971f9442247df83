WITH typed AS (
    SELECT invoice_no, stock_code, description,
           TRY_CAST(quantity AS DECIMAL(18,3)) AS quantity,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
                WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
           CASE WHEN abs(TRY_CAST(unit_price AS DECIMAL(38,3))) < 100000
                THEN CAST(TRY_CAST(unit_price AS DECIMAL(38,3)) AS DECIMAL(8,3)) END AS unit_price,
           customer_id, country,
           CASE WHEN regexp_full_match(regexp_replace(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0$', ''), '[0-9]{1,18}')
          THEN CAST(regexp_replace(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0$', '') AS BIGINT) END AS id_customer
    FROM user_purchase
), spend AS (
    SELECT id_customer, CAST(sum(quantity * unit_price) AS DECIMAL(38,9)) AS amount_spent
    FROM typed WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND id_customer IS NOT NULL GROUP BY id_customer
), latest AS (
    SELECT id_review AS review_id,
           arg_max_null(cid, (landed_at, source_file, coalesce(review_str, ''), review_str IS NOT NULL, coalesce(cid, -9223372036854775808), cid IS NOT NULL)) AS user_id,
           arg_max_null(review_str, (landed_at, source_file, coalesce(review_str, ''), review_str IS NOT NULL, coalesce(cid, -9223372036854775808), cid IS NOT NULL)) AS review_str,
           max(landed_at) AS landed_at,
           count(*) AS versions
    FROM movie_review GROUP BY id_review
),
s AS (SELECT user_id, count(*) AS review_count, CAST(sum(CASE WHEN list_contains(CASE WHEN review_str IS NULL THEN NULL
              WHEN review_str = '' THEN ['']
              WHEN regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END, 'good') THEN 1 ELSE 0 END) AS BIGINT) AS review_score FROM latest WHERE user_id IS NOT NULL GROUP BY 1)
SELECT sp.id_customer, sp.amount_spent, s.review_count, s.review_score, CAST(s.review_score AS DOUBLE) / s.review_count AS positive_share
FROM spend sp JOIN s ON s.user_id = sp.id_customer
