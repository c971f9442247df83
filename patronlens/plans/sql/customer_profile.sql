WITH latest AS (
    SELECT id_review AS review_id,
           arg_max_null(cid, (landed_at, source_file, coalesce(review_str, ''), review_str IS NOT NULL, coalesce(cid, -9223372036854775808), cid IS NOT NULL)) AS user_id,
           arg_max_null(review_str, (landed_at, source_file, coalesce(review_str, ''), review_str IS NOT NULL, coalesce(cid, -9223372036854775808), cid IS NOT NULL)) AS review_str,
           max(landed_at) AS landed_at,
           count(*) AS versions
    FROM movie_review GROUP BY id_review
), parsed AS (
    SELECT id_review, log, source_file, landed_at,
           log IS NOT NULL AND log <> '' AND NOT regexp_matches(log, '</reviewlog>[ \t\n\x0B\f\r]*$') AS quarantined,
           CASE WHEN log IS NULL OR log = '' THEN NULL ELSE replace(replace(replace(replace(replace(regexp_extract(log, '(?s)<logDate>(.*?)</logDate>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS log_date_text,
           CASE WHEN log IS NULL OR log = '' THEN NULL ELSE replace(replace(replace(replace(replace(regexp_extract(log, '(?s)<device>(.*?)</device>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS device,
           CASE WHEN log IS NULL OR log = '' THEN NULL ELSE replace(replace(replace(replace(replace(regexp_extract(log, '(?s)<location>(.*?)</location>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS location,
           CASE WHEN log IS NULL OR log = '' THEN NULL ELSE replace(replace(replace(replace(replace(regexp_extract(log, '(?s)<os>(.*?)</os>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS os,
           CASE WHEN log IS NULL OR log = '' THEN NULL ELSE replace(replace(replace(replace(replace(regexp_extract(log, '(?s)<browser>(.*?)</browser>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS browser,
           CASE WHEN log IS NULL OR log = '' THEN NULL ELSE replace(replace(replace(replace(replace(regexp_extract(log, '(?s)<ipAddress>(.*?)</ipAddress>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS ip_address,
           CASE WHEN log IS NULL OR log = '' THEN NULL ELSE replace(replace(replace(replace(replace(regexp_extract(log, '(?s)<phoneNumber>(.*?)</phoneNumber>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS phone_number
    FROM log_reviews
), parsed_ok AS (
    SELECT *, CASE WHEN regexp_extract(trim(log_date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', 1) <> '' THEN TRY_CAST(regexp_extract(trim(log_date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', 1) || '-' || lpad(CASE WHEN regexp_extract(trim(log_date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', 2) = '' THEN '1' ELSE regexp_extract(trim(log_date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', 2) END, 2, '0') || '-' || lpad(CASE WHEN regexp_extract(trim(log_date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', 3) = '' THEN '1' ELSE regexp_extract(trim(log_date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', 3) END, 2, '0') AS DATE) END AS log_date FROM parsed WHERE NOT quarantined
), latest_logs AS (
    SELECT id_review AS log_id,
           arg_max_null(log_date, (landed_at, source_file, coalesce(log, ''), log IS NOT NULL)) AS log_date,
           arg_max_null(device, (landed_at, source_file, coalesce(log, ''), log IS NOT NULL)) AS device,
           arg_max_null(location, (landed_at, source_file, coalesce(log, ''), log IS NOT NULL)) AS location,
           arg_max_null(os, (landed_at, source_file, coalesce(log, ''), log IS NOT NULL)) AS os,
           arg_max_null(browser, (landed_at, source_file, coalesce(log, ''), log IS NOT NULL)) AS browser,
           arg_max_null(ip_address, (landed_at, source_file, coalesce(log, ''), log IS NOT NULL)) AS ip_address,
           arg_max_null(phone_number, (landed_at, source_file, coalesce(log, ''), log IS NOT NULL)) AS phone_number,
           max(landed_at) AS landed_at,
           count(*) AS copies
    FROM parsed_ok GROUP BY id_review
), paired AS (
    SELECT r.review_id, r.user_id, CASE WHEN list_contains(CASE WHEN r.review_str IS NULL THEN NULL
              WHEN r.review_str = '' THEN ['']
              WHEN regexp_replace(lower(r.review_str), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(lower(r.review_str), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END, 'good') THEN 1 ELSE 0 END AS positive_review,
           l.log_id IS NOT NULL AS has_log, l.log_date, l.device, l.location, l.os, l.browser
    FROM latest r LEFT JOIN latest_logs l ON l.log_id = r.review_id
), typed AS (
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
), lines AS (
    SELECT id_customer, trim(country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS country FROM typed
), bought AS (
    SELECT id_customer, max(invoice_date) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS last_purchase,
           count(DISTINCT invoice_no) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS frequency, sum(quantity * unit_price) AS monetary
    FROM typed WHERE id_customer IS NOT NULL GROUP BY id_customer
), reviewed AS (
    SELECT user_id AS id_customer, count(*) AS review_count, sum(positive_review) AS review_score, max(log_date) AS last_review
    FROM paired WHERE user_id IS NOT NULL GROUP BY user_id
), usual_country AS (SELECT id_customer AS id_customer, country AS value FROM (SELECT id_customer, country, count(*) AS n FROM lines WHERE id_customer IS NOT NULL AND country <> '' GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY id_customer ORDER BY n DESC, country) = 1),
usual_location AS (SELECT user_id AS id_customer, location AS value FROM (SELECT user_id, location, count(*) AS n FROM paired WHERE user_id IS NOT NULL AND location <> '' GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, location) = 1),
usual_device AS (SELECT user_id AS id_customer, device AS value FROM (SELECT user_id, device, count(*) AS n FROM paired WHERE user_id IS NOT NULL AND device <> '' GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, device) = 1)
SELECT id_customer, c.value AS country, b.last_purchase, coalesce(b.frequency, 0) AS frequency, CAST(coalesce(b.monetary, 0) AS DECIMAL(38,9)) AS monetary,
       coalesce(r.review_count, 0) AS review_count, CAST(coalesce(r.review_score, 0) AS BIGINT) AS review_score, r.last_review, l.value AS location, d.value AS device
FROM bought b FULL JOIN reviewed r USING (id_customer)
LEFT JOIN usual_country c USING (id_customer) LEFT JOIN usual_location l USING (id_customer) LEFT JOIN usual_device d USING (id_customer)
