WITH flagged AS (
    SELECT id_review, log,
           log IS NULL OR log = '' OR NOT regexp_matches(log, '</reviewlog>[ \t\n\x0B\f\r]*$') AS corrupt
    FROM log_reviews
), f AS (
    SELECT id_review, corrupt,
           CASE WHEN NOT corrupt THEN replace(replace(replace(replace(replace(CASE WHEN len(regexp_extract_all(log, '(?s)<logDate>(.*?)</logDate>|<logDate[ \t\n\x0B\f\r]*/>', 1)) > 0 THEN trim(coalesce(regexp_extract_all(log, '(?s)<logDate>(.*?)</logDate>|<logDate[ \t\n\x0B\f\r]*/>', 1)[-1], ''), ' ' || chr(9) || chr(10) || chr(13)) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS log_date_text,
           CASE WHEN NOT corrupt THEN replace(replace(replace(replace(replace(CASE WHEN len(regexp_extract_all(log, '(?s)<device>(.*?)</device>|<device[ \t\n\x0B\f\r]*/>', 1)) > 0 THEN trim(coalesce(regexp_extract_all(log, '(?s)<device>(.*?)</device>|<device[ \t\n\x0B\f\r]*/>', 1)[-1], ''), ' ' || chr(9) || chr(10) || chr(13)) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS device,
           CASE WHEN NOT corrupt THEN replace(replace(replace(replace(replace(CASE WHEN len(regexp_extract_all(log, '(?s)<location>(.*?)</location>|<location[ \t\n\x0B\f\r]*/>', 1)) > 0 THEN trim(coalesce(regexp_extract_all(log, '(?s)<location>(.*?)</location>|<location[ \t\n\x0B\f\r]*/>', 1)[-1], ''), ' ' || chr(9) || chr(10) || chr(13)) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS location,
           CASE WHEN NOT corrupt THEN replace(replace(replace(replace(replace(CASE WHEN len(regexp_extract_all(log, '(?s)<os>(.*?)</os>|<os[ \t\n\x0B\f\r]*/>', 1)) > 0 THEN trim(coalesce(regexp_extract_all(log, '(?s)<os>(.*?)</os>|<os[ \t\n\x0B\f\r]*/>', 1)[-1], ''), ' ' || chr(9) || chr(10) || chr(13)) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS os,
           CASE WHEN NOT corrupt THEN replace(replace(replace(replace(replace(CASE WHEN len(regexp_extract_all(log, '(?s)<browser>(.*?)</browser>|<browser[ \t\n\x0B\f\r]*/>', 1)) > 0 THEN trim(coalesce(regexp_extract_all(log, '(?s)<browser>(.*?)</browser>|<browser[ \t\n\x0B\f\r]*/>', 1)[-1], ''), ' ' || chr(9) || chr(10) || chr(13)) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS browser,
           CASE WHEN NOT corrupt THEN replace(replace(replace(replace(replace(CASE WHEN len(regexp_extract_all(log, '(?s)<ipAddress>(.*?)</ipAddress>|<ipAddress[ \t\n\x0B\f\r]*/>', 1)) > 0 THEN trim(coalesce(regexp_extract_all(log, '(?s)<ipAddress>(.*?)</ipAddress>|<ipAddress[ \t\n\x0B\f\r]*/>', 1)[-1], ''), ' ' || chr(9) || chr(10) || chr(13)) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS ip_address,
           CASE WHEN NOT corrupt THEN replace(replace(replace(replace(replace(CASE WHEN len(regexp_extract_all(log, '(?s)<phoneNumber>(.*?)</phoneNumber>|<phoneNumber[ \t\n\x0B\f\r]*/>', 1)) > 0 THEN trim(coalesce(regexp_extract_all(log, '(?s)<phoneNumber>(.*?)</phoneNumber>|<phoneNumber[ \t\n\x0B\f\r]*/>', 1)[-1], ''), ' ' || chr(9) || chr(10) || chr(13)) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS phone_number
    FROM flagged
)
SELECT id_review AS log_id, CASE WHEN regexp_extract(trim(log_date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', 1) <> '' THEN TRY_CAST(regexp_extract(trim(log_date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', 1) || '-' || lpad(CASE WHEN regexp_extract(trim(log_date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', 2) = '' THEN '1' ELSE regexp_extract(trim(log_date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', 2) END, 2, '0') || '-' || lpad(CASE WHEN regexp_extract(trim(log_date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', 3) = '' THEN '1' ELSE regexp_extract(trim(log_date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', 3) END, 2, '0') AS DATE) END AS log_date, device, location, os, browser, ip_address, phone_number, corrupt FROM f
