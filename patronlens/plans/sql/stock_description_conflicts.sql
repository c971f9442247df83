WITH pairs AS (
    SELECT stock_code, description, count(*) AS lines FROM user_purchase WHERE description IS NOT NULL GROUP BY 1, 2
), v AS (SELECT stock_code, count(*) AS variants FROM pairs GROUP BY 1 HAVING count(*) >= 2)
SELECT p.stock_code, p.description, p.lines, v.variants FROM pairs p JOIN v ON p.stock_code IS NOT DISTINCT FROM v.stock_code
