WITH h AS (
    SELECT order_id, buyer_id, subtotal, CAST(date_trunc('month', order_date) AS DATE) AS month FROM order_header
), f AS (
    SELECT buyer_id, MIN(month) AS cohort_month FROM h GROUP BY buyer_id
)
SELECT f.cohort_month,
       CAST((year(h.month) - year(f.cohort_month)) * 12 + month(h.month) - month(f.cohort_month) AS INTEGER) AS month_offset,
       COUNT(DISTINCT h.buyer_id) AS active_buyers, COUNT(*) AS orders,
       CAST(SUM(h.subtotal) AS DECIMAL(29,4)) AS total_sales
FROM h JOIN f ON f.buyer_id = h.buyer_id
GROUP BY 1, 2
