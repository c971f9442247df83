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
),
r AS (SELECT *, row_number() OVER (ORDER BY amount_spent, id_customer) AS r, count(*) OVER () AS n FROM spend)
SELECT CAST(floor((r - 1) * 10 / n) + 1 AS INTEGER) AS decile, count(*) AS customers, min(amount_spent) AS min_spent,
       max(amount_spent) AS max_spent, CAST(sum(amount_spent) AS DECIMAL(38,9)) AS total_spent
FROM r GROUP BY 1
