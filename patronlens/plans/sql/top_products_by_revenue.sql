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
),
totals AS (
    SELECT month, stock_code, CAST(sum(value) AS DECIMAL(38,9)) AS revenue, CAST(sum(quantity) AS DECIMAL(38,3)) AS units
    FROM lines GROUP BY month, stock_code
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, stock_code ASC) AS rank FROM totals
), descs AS (
    SELECT stock_code, description, count(*) AS n FROM lines WHERE description IS NOT NULL GROUP BY 1, 2
), usual AS (
    SELECT stock_code, description FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description ASC) AS k FROM descs) WHERE k = 1
)
SELECT r.month, CAST(r.rank AS INTEGER) AS rank, r.stock_code, u.description, r.revenue, r.units
FROM ranked r LEFT JOIN usual u ON u.stock_code IS NOT DISTINCT FROM r.stock_code WHERE r.rank <= 10
