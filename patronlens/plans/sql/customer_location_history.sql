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
), daily AS (
    SELECT user_id AS id_customer, log_date, arg_max(location, review_id) AS location
    FROM paired WHERE user_id IS NOT NULL AND log_date IS NOT NULL AND location <> '' GROUP BY ALL
), changes AS (
    SELECT * FROM daily
    QUALIFY lag(location) OVER (PARTITION BY id_customer ORDER BY log_date) IS DISTINCT FROM location
), history AS (
    SELECT id_customer, location, log_date AS valid_from,
           CAST(lead(log_date) OVER (PARTITION BY id_customer ORDER BY log_date) - INTERVAL 1 DAY AS DATE) AS valid_to
    FROM changes
)
SELECT *, valid_to IS NULL AS is_current FROM history
