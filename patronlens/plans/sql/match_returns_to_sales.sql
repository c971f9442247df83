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
), returned AS (
    SELECT *, row_number() OVER () AS line FROM typed WHERE quantity < 0
)
SELECT r.invoice_no, r.stock_code, r.id_customer, r.quantity, r.invoice_date AS returned_at, CAST(r.quantity * r.unit_price AS DECIMAL(38,9)) AS refund,
       s.invoice_no AS sale_invoice, s.invoice_date AS sold_at, CAST(date_diff('day', CAST(s.invoice_date AS DATE), CAST(r.invoice_date AS DATE)) AS INTEGER) AS days_kept
FROM returned r LEFT JOIN typed s
  ON s.quantity > 0 AND s.id_customer = r.id_customer AND s.stock_code = r.stock_code AND s.invoice_date <= r.invoice_date
QUALIFY row_number() OVER (PARTITION BY r.line ORDER BY s.invoice_date DESC, s.invoice_no DESC) = 1
