WITH versions AS (SELECT DISTINCT * FROM order_line),
copies AS (
    SELECT line_id, COUNT(*) AS copies, MIN(modified_at) AS first_seen, MAX(modified_at) AS last_seen
    FROM order_line GROUP BY line_id HAVING COUNT(*) > 1
)
SELECT c.line_id, c.copies, (SELECT COUNT(*) FROM versions v WHERE v.line_id = c.line_id) AS versions,
       c.first_seen, c.last_seen
FROM copies c
