-- Senders of the stable token on ethereum by first day over all history, days since 2025-11-01.
WITH first_seen AS (
  SELECT from_address, MIN(CAST(timezone('UTC', block_time) AS DATE)) AS first_day
  FROM token_transfers WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5') GROUP BY 1)
SELECT first_day, COUNT(*) AS new_senders_that_day FROM first_seen
WHERE first_day >= DATE '2025-11-01' GROUP BY 1 ORDER BY 1 DESC LIMIT 30
