WITH gaps AS (
  SELECT buyer_id, order_id, lag(order_id) OVER following AS previous_order_id,
         CAST(date_diff('day', lag(CAST(order_date AS DATE)) OVER following, CAST(order_date AS DATE)) AS INTEGER) AS gap_days
  FROM order_header
  WINDOW following AS (PARTITION BY buyer_id ORDER BY order_date, order_id)
)
SELECT buyer_id, order_id, previous_order_id, gap_days,
       quantile_cont(gap_days, 0.5) OVER (PARTITION BY buyer_id) AS median_gap_days,
       max(gap_days) OVER (PARTITION BY buyer_id) AS longest_gap_days
FROM gaps WHERE previous_order_id IS NOT NULL
