SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, count(*) AS copies
FROM user_purchase GROUP BY ALL HAVING count(*) > 1
