WITH raw AS (SELECT * FROM user_purchase), conv AS (
    SELECT *,
           TRY_CAST(quantity AS DECIMAL(18,3)) AS q,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
                WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS d,
           TRY_CAST(unit_price AS DECIMAL(38,3)) AS wide
    FROM raw
),
v AS (
    SELECT count(*) AS checked,
           count(*) FILTER (WHERE length(invoice_no) > 10) AS l1, count(*) FILTER (WHERE length(stock_code) > 20) AS l2,
           count(*) FILTER (WHERE length(description) > 1000) AS l3, count(*) FILTER (WHERE length(customer_id) > 20) AS l4,
           count(*) FILTER (WHERE length(country) > 20) AS l5,
           count(*) FILTER (WHERE quantity IS NOT NULL AND q IS NULL) AS c1,
           count(*) FILTER (WHERE unit_price IS NOT NULL AND wide IS NULL) AS c2,
           count(*) FILTER (WHERE invoice_date IS NOT NULL AND d IS NULL) AS c3,
           count(*) FILTER (WHERE abs(wide) >= 100000) AS r1,
           count(*) FILTER (WHERE invoice_no IS NULL) AS n1, count(*) FILTER (WHERE stock_code IS NULL) AS n2,
           count(*) FILTER (WHERE description IS NULL) AS n3, count(*) FILTER (WHERE quantity IS NULL) AS n4,
           count(*) FILTER (WHERE invoice_date IS NULL) AS n5, count(*) FILTER (WHERE unit_price IS NULL) AS n6,
           count(*) FILTER (WHERE customer_id IS NULL) AS n7, count(*) FILTER (WHERE country IS NULL) AS n8
    FROM conv
)
SELECT column_name, rule, CAST(violations AS BIGINT) AS violations, CAST(checked AS BIGINT) AS checked FROM v,
LATERAL (VALUES ('invoice_no', 'length', l1), ('stock_code', 'length', l2), ('description', 'length', l3),
                ('customer_id', 'length', l4), ('country', 'length', l5), ('quantity', 'conversion', c1),
                ('unit_price', 'conversion', c2), ('invoice_date', 'conversion', c3), ('unit_price', 'range', r1),
                ('invoice_no', 'null', n1), ('stock_code', 'null', n2), ('description', 'null', n3), ('quantity', 'null', n4),
                ('invoice_date', 'null', n5), ('unit_price', 'null', n6), ('customer_id', 'null', n7), ('country', 'null', n8))
        AS t(column_name, rule, violations)
