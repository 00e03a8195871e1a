WITH days AS (
  SELECT d::DATE AS day, s::INT AS store, d + INTERVAL 32 HOUR AS reported_at
  FROM range(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY) days(d) CROSS JOIN range(101, 106) stores(s)
), versions AS (
  SELECT DISTINCT * FROM movements
), sales AS (
  SELECT *, CASE WHEN direction = 1 THEN 1 ELSE -1 END * (amount - coalesce(discount, 0)) AS net
  FROM versions
  WHERE day <= updated_at::DATE AND kind = 1
    AND ((direction = 1 AND return_flag = 0 AND doc_type IN (1, 4)) OR (direction = 0 AND return_flag = 1 AND doc_type IN (3, 13)))
), now AS (
  SELECT day, out_location AS store, sum(net) AS revenue FROM sales s
  WHERE NOT EXISTS (FROM versions v WHERE v.line_id = s.line_id AND v.updated_at > s.updated_at) GROUP BY ALL
), earlier AS (
  SELECT day, out_location AS store, sum(net) AS revenue FROM sales s
  WHERE updated_at < day + INTERVAL 32 HOUR AND NOT EXISTS (
    FROM versions v WHERE v.line_id = s.line_id AND v.updated_at > s.updated_at AND v.updated_at < s.day + INTERVAL 32 HOUR)
  GROUP BY ALL
), joined AS (
  SELECT day, store, coalesce(earlier.revenue, 0)::DECIMAL(18,2) AS reported_revenue, coalesce(now.revenue, 0)::DECIMAL(18,2) AS current_revenue
  FROM days LEFT JOIN earlier USING (day, store) LEFT JOIN now USING (day, store)
)
SELECT *, (current_revenue - reported_revenue)::DECIMAL(18,2) AS change,
  CASE WHEN reported_revenue = 0 THEN 0 ELSE round((current_revenue - reported_revenue) * 100.0 / reported_revenue, 2) END::DECIMAL(18,2) AS change_pct
FROM joined
