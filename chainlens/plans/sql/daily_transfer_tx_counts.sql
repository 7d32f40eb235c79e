-- Stable-token ethereum rows per day versus distinct and multi-row transactions.
WITH d AS (SELECT DISTINCT * FROM token_transfers WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5')),
per_tx AS (SELECT contract_address, CAST(timezone('UTC', block_time) AS DATE) AS day, tx_hash, COUNT(*) AS n
           FROM d GROUP BY 1, 2, 3)
SELECT contract_address AS token_address, day, SUM(n)::BIGINT AS transfer_rows, COUNT(*) AS distinct_transactions,
       COUNT(*) FILTER (WHERE n >= 2) AS multi_transfer_transactions
FROM per_tx GROUP BY 1, 2
