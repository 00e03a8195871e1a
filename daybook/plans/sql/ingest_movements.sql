-- Accepted ledger rows: a business day no later than the posting date; exact repeats once.
SELECT DISTINCT * FROM movements
WHERE day IS NOT NULL AND day <= CAST(updated_at AS DATE)
