WITH l AS (
    SELECT DISTINCT ON (line_id) * FROM order_line
), v AS (
    SELECT product_id, special_offer_id, qty, unit_price_discount,
           CAST(CAST(qty AS DECIMAL(10,0)) * unit_price AS DECIMAL(38,8)) AS gross,
           CAST(CAST(qty AS DECIMAL(10,0)) * unit_price * CAST(1 - unit_price_discount AS DECIMAL(7,4)) AS DECIMAL(38,8)) AS net
    FROM l WHERE unit_price IS NOT NULL
)
SELECT product_id, special_offer_id, COUNT(*) AS line_count, CAST(SUM(qty) AS BIGINT) AS units,
       CAST(SUM(gross) AS DECIMAL(38,8)) AS gross_value, CAST(SUM(net) AS DECIMAL(38,8)) AS net_value,
       CAST(SUM(gross) - SUM(net) AS DECIMAL(38,8)) AS discount_given,
       CAST(CAST(CAST(SUM(unit_price_discount) * 10000 AS HUGEINT) // COUNT(unit_price_discount) AS DECIMAL(38,0)) / 10000 AS DECIMAL(19,4)) AS mean_discount
FROM v GROUP BY product_id, special_offer_id
