WITH parsed AS (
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
)
SELECT CAST(0 AS BIGINT) AS id_browser, CAST(NULL AS VARCHAR) AS browser
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY v) AS BIGINT), v FROM (SELECT DISTINCT browser AS v FROM parsed_ok WHERE browser IS NOT NULL AND browser <> '')
