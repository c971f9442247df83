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
), dims AS (
    SELECT 'location' AS dim_name, location AS value FROM parsed_ok UNION SELECT 'os', os FROM parsed_ok
    UNION SELECT 'browser', browser FROM parsed_ok
), keyed AS (
    SELECT dim_name, value, row_number() OVER (PARTITION BY dim_name ORDER BY value) AS k FROM dims WHERE value IS NOT NULL AND value <> ''
),
facts AS (
    SELECT r.user_id AS id_customer,
           CAST(coalesce(year(l.log_date) * 10000 + month(l.log_date) * 100 + day(l.log_date), 0) AS BIGINT) AS id_insert_date,
           CAST(coalesce(kl.k, 0) AS BIGINT) AS id_location, CAST(coalesce(ko.k, 0) AS BIGINT) AS id_os,
           CAST(coalesce(kb.k, 0) AS BIGINT) AS id_browser, CASE WHEN list_contains(CASE WHEN r.review_str IS NULL THEN NULL
              WHEN r.review_str = '' THEN ['']
              WHEN regexp_replace(lower(r.review_str), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(lower(r.review_str), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END, 'good') THEN 1 ELSE 0 END AS positive_review
    FROM latest r LEFT JOIN latest_logs l ON l.log_id = r.review_id
    LEFT JOIN keyed kl ON kl.dim_name = 'location' AND kl.value = l.location
    LEFT JOIN keyed ko ON ko.dim_name = 'os' AND ko.value = l.os
    LEFT JOIN keyed kb ON kb.dim_name = 'browser' AND kb.value = l.browser
    WHERE r.user_id IS NOT NULL
)
SELECT f.id_customer, f.id_insert_date, f.id_location, f.id_os, f.id_browser,
       CAST(coalesce(any_value(s.amount_spent), 0) AS DECIMAL(38,9)) AS amount_spent,
       CAST(sum(f.positive_review) AS BIGINT) AS review_score, count(*) AS review_count
FROM facts f LEFT JOIN spend s ON s.id_customer = f.id_customer
GROUP BY f.id_customer, f.id_insert_date, f.id_location, f.id_os, f.id_browser
