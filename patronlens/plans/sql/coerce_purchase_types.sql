WITH raw AS (SELECT row_number() OVER () AS line_no, * FROM user_purchase), conv AS (
    SELECT *,
           TRY_CAST(quantity AS DECIMAL(18,3)) AS q,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
                WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS d,
           TRY_CAST(unit_price AS DECIMAL(38,3)) AS wide
    FROM raw
)
SELECT line_no, invoice_no, stock_code, description, q AS quantity, d AS invoice_date,
       CASE WHEN abs(wide) < 100000 THEN CAST(wide AS DECIMAL(8,3)) END AS unit_price, customer_id, country,
       CASE WHEN length(invoice_no) > 10 THEN 'invoice_no:length'
            WHEN length(stock_code) > 20 THEN 'stock_code:length'
            WHEN length(description) > 1000 THEN 'description:length'
            WHEN quantity IS NOT NULL AND q IS NULL THEN 'quantity:conversion'
            WHEN invoice_date IS NOT NULL AND d IS NULL THEN 'invoice_date:conversion'
            WHEN unit_price IS NOT NULL AND wide IS NULL THEN 'unit_price:conversion'
            WHEN abs(wide) >= 100000 THEN 'unit_price:range'
            WHEN length(customer_id) > 20 THEN 'customer_id:length'
            WHEN length(country) > 20 THEN 'country:length' END AS error
FROM conv
