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
),
baskets AS (SELECT DISTINCT invoice_no, stock_code FROM typed WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0),
support AS (SELECT stock_code, count(*) AS support FROM baskets GROUP BY 1),
pairs AS (SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS invoices
          FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.code_a, p.code_b, p.invoices, sa.support AS support_a, sb.support AS support_b,
       CAST(p.invoices AS DOUBLE) / sa.support AS confidence
FROM pairs p JOIN support sa ON sa.stock_code = p.code_a JOIN support sb ON sb.stock_code = p.code_b
