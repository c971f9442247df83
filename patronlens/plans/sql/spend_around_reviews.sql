WITH latest AS (
    SELECT id_review AS review_id,
           arg_max_null(cid, (landed_at, source_file, coalesce(review_str, ''), review_str IS NOT NULL, coalesce(cid, -9223372036854775808), cid IS NOT NULL)) AS user_id,
           arg_max_null(review_str, (landed_at, source_file, coalesce(review_str, ''), review_str IS NOT NULL, coalesce(cid, -9223372036854775808), cid IS NOT NULL)) AS review_str
    FROM movie_review GROUP BY id_review
), usable AS (
    SELECT id_review, log, source_file, landed_at,
           CASE WHEN log <> '' THEN trim(regexp_extract(log, '(?s)<logDate>(.*?)</logDate>', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS date_text
    FROM log_reviews
    WHERE log IS NULL OR log = '' OR regexp_matches(log, '</reviewlog>[ \t\n\x0B\f\r]*$')
), dated AS (
    SELECT *, regexp_extract(date_text, '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$', ['y', 'm', 'd']) AS p FROM usable
), current_log AS (
    SELECT id_review,
           arg_max_null(CASE WHEN p.y <> '' THEN TRY_CAST(p.y || '-' || lpad(coalesce(nullif(p.m, ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(p.d, ''), '1'), 2, '0') AS DATE) END,
                        (landed_at, source_file, coalesce(log, ''), log IS NOT NULL)) AS log_date
    FROM dated GROUP BY id_review
), reviews AS (
    SELECT l.review_id, l.user_id, c.log_date,
           CASE WHEN regexp_matches(lower(l.review_str), '(^|[ \t\n\x0B\f\r])good($|[ \t\n\x0B\f\r])') THEN 1 ELSE 0 END AS positive_review
    FROM latest l JOIN current_log c ON c.id_review = l.review_id
    WHERE l.user_id IS NOT NULL AND c.log_date IS NOT NULL
), typed AS (
    SELECT invoice_no, TRY_CAST(quantity AS DECIMAL(18,3)) AS quantity,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
                WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
           CASE WHEN abs(TRY_CAST(unit_price AS DECIMAL(38,3))) < 100000 THEN CAST(TRY_CAST(unit_price AS DECIMAL(38,3)) AS DECIMAL(8,3)) END AS unit_price,
           TRY_CAST(regexp_extract(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT) AS id_customer
    FROM user_purchase
), invoices AS (
    SELECT invoice_no, CAST(min(invoice_date) AS DATE) AS day, min(id_customer) AS id_customer, CAST(sum(quantity * unit_price) AS DECIMAL(38,9)) AS total
    FROM typed GROUP BY invoice_no
)
SELECT r.review_id, r.user_id, r.positive_review, r.log_date,
       count(*) FILTER (WHERE i.day < r.log_date) AS invoices_before,
       coalesce(sum(i.total) FILTER (WHERE i.day < r.log_date), 0) AS spend_before,
       count(*) FILTER (WHERE i.day > r.log_date) AS invoices_after,
       coalesce(sum(i.total) FILTER (WHERE i.day > r.log_date), 0) AS spend_after
FROM reviews r LEFT JOIN invoices i
  ON i.id_customer = r.user_id AND i.day <> r.log_date AND i.day BETWEEN r.log_date - 30 AND r.log_date + 30
GROUP BY ALL
