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
), lines AS (
    SELECT *, trim(country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS country_key, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
           quantity * unit_price AS value
    FROM typed WHERE invoice_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
)
SELECT country_key AS country, month, 0 AS level, CAST(sum(value) AS DECIMAL(38,9)) AS revenue, count(*) AS lines FROM lines GROUP BY 1, 2
UNION ALL
SELECT country_key, NULL, 1, CAST(sum(value) AS DECIMAL(38,9)), count(*) FROM lines GROUP BY 1
UNION ALL
SELECT NULL, NULL, 2, CAST(sum(value) AS DECIMAL(38,9)), count(*) FROM lines
