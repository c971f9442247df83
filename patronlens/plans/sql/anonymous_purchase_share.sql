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
)
SELECT trim(country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS country, count(*) AS lines, count(*) FILTER (WHERE id_customer IS NULL) AS anonymous_lines,
       CAST(count(*) FILTER (WHERE id_customer IS NULL) AS DOUBLE) / count(*) AS anonymous_share,
       CAST(coalesce(sum(quantity * unit_price) FILTER (WHERE id_customer IS NULL), 0) AS DECIMAL(38,9)) AS anonymous_revenue
FROM typed GROUP BY 1
