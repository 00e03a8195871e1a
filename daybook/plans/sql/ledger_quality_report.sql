-- Ledger rows breaking each data rule: exact repeats, superseded versions, missing or
-- future business days, unknown product codes and unknown locations.
WITH v AS (SELECT line_id, updated_at, count(*) AS n FROM movements GROUP BY line_id, updated_at),
c AS (
    SELECT
        (SELECT sum(n - 1) FROM v) AS exact_repeat,
        (SELECT count(*) FROM v) - (SELECT count(DISTINCT line_id) FROM movements) AS superseded,
        (SELECT count(*) FROM movements WHERE day IS NULL) AS null_day,
        (SELECT count(*) FROM movements WHERE day > CAST(updated_at AS DATE)) AS day_after_posting,
        (SELECT count(*) FROM movements m WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = m.sku))
            AS unknown_sku,
        (SELECT count(*) FROM movements m
         WHERE (m.in_location IS NOT NULL AND m.in_location <> 0
                AND m.in_location NOT IN (SELECT location FROM locations))
            OR (m.out_location IS NOT NULL AND m.out_location <> 0
                AND m.out_location NOT IN (SELECT location FROM locations))) AS unknown_location
)
SELECT 'exact_repeat' AS rule, CAST(exact_repeat AS BIGINT) AS row_count FROM c
UNION ALL SELECT 'superseded', CAST(superseded AS BIGINT) FROM c
UNION ALL SELECT 'null_day', CAST(null_day AS BIGINT) FROM c
UNION ALL SELECT 'day_after_posting', CAST(day_after_posting AS BIGINT) FROM c
UNION ALL SELECT 'unknown_sku', CAST(unknown_sku AS BIGINT) FROM c
UNION ALL SELECT 'unknown_location', CAST(unknown_location AS BIGINT) FROM c
