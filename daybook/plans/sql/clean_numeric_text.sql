-- Receipt number and day text read as Turkish-formatted numbers; anything not a plain finite number is NULL.
WITH t AS (
    SELECT receipt_id,
           replace(replace(replace(regexp_replace(receipt_no, '^\s+|\s+$', '', 'g'), ' ', ''), '.', ''), ',', '.') AS n,
           replace(replace(replace(regexp_replace(day, '^\s+|\s+$', '', 'g'), ' ', ''), '.', ''), ',', '.') AS d
    FROM pos_receipts
)
SELECT receipt_id,
       CASE WHEN regexp_full_match(n, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(n AS DOUBLE)) THEN TRY_CAST(n AS DOUBLE) END AS receipt_no_value,
       CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(d AS DOUBLE)) THEN TRY_CAST(d AS DOUBLE) END AS day_value
FROM t
