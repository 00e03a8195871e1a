WITH items AS (
  SELECT DISTINCT l.receipt_id, l.sku
  FROM receipt_lines l JOIN pos_receipts r USING (receipt_id)
  WHERE trim(r.status) = '0' AND coalesce(trim(r.doc_type), '') <> '2' AND coalesce(trim(l.status), '') <> '1'
    AND coalesce(try_strptime(trim(r.day), '%d.%m.%Y'), try_strptime(trim(r.day), '%Y-%m-%d')) IS NOT NULL AND l.sku IS NOT NULL
), sizes AS (SELECT sku, count(*) AS baskets FROM items GROUP BY sku
), pairs AS (
  SELECT a.sku, b.sku AS partner, count(*) AS together
  FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.sku <> b.sku GROUP BY ALL
), ranked AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY together DESC, partner) AS rank FROM pairs)
SELECT r.sku, r.rank::INT AS rank, r.partner, r.together, s.baskets,
  r.together::DOUBLE * (SELECT count(DISTINCT receipt_id) FROM items) / (s.baskets::DOUBLE * p.baskets) AS lift
FROM ranked r JOIN sizes s ON s.sku = r.sku JOIN sizes p ON p.sku = r.partner WHERE r.rank <= 5
