-- The fifty newest-posted current ledger lines, with position and the ledger's full row count.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
),
ledger AS (
    SELECT line_id, updated_at FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)
)
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, line_id) AS INT) AS position, line_id, updated_at,
       CAST((SELECT count(*) FROM ledger) AS BIGINT) AS total_rows
FROM ledger ORDER BY updated_at DESC, line_id LIMIT 50
