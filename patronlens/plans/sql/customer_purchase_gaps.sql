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
), inv AS (SELECT invoice_no, min(invoice_date) AS invoice_date, min(id_customer) AS id_customer, min(country) AS country,
       count(*) AS lines, CAST(sum(quantity * unit_price) AS DECIMAL(38,9)) AS total,
       starts_with(invoice_no, 'C') AS cancelled
FROM typed GROUP BY invoice_no),
g AS (
    SELECT id_customer, invoice_no, invoice_date,
           lag(invoice_no) OVER w AS prev_invoice_no, lag(invoice_date) OVER w AS prev_invoice_date
    FROM inv WHERE id_customer IS NOT NULL AND invoice_date IS NOT NULL AND NOT cancelled
    WINDOW w AS (PARTITION BY id_customer ORDER BY invoice_date, invoice_no)
)
SELECT *, CAST(epoch(invoice_date) - epoch(prev_invoice_date) AS BIGINT) AS gap_seconds FROM g
