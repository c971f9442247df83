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
),
prior AS (SELECT DISTINCT dim_name, member_key, member_value FROM prior_dims),
cur AS (
    SELECT 'device' AS dim_name, device AS value FROM parsed_ok UNION SELECT 'location', location FROM parsed_ok
    UNION SELECT 'os', os FROM parsed_ok UNION SELECT 'browser', browser FROM parsed_ok
), cur2 AS (SELECT * FROM cur WHERE value IS NOT NULL AND value <> ''),
new AS (SELECT c.* FROM cur2 c WHERE NOT EXISTS (SELECT 1 FROM prior p WHERE p.dim_name = c.dim_name AND p.member_value = c.value)),
top AS (SELECT dim_name, max(member_key) AS top FROM prior GROUP BY 1)
SELECT p.dim_name, p.member_key, p.member_value, false AS is_new,
       EXISTS (SELECT 1 FROM cur2 c WHERE c.dim_name = p.dim_name AND c.value = p.member_value) AS in_logs
FROM prior p
UNION ALL
SELECT n.dim_name, CAST(coalesce(t.top, 0) + row_number() OVER (PARTITION BY n.dim_name ORDER BY n.value) AS BIGINT), n.value, true, true
FROM new n LEFT JOIN top t ON t.dim_name = n.dim_name
