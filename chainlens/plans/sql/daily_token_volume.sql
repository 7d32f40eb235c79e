-- Per chain, token and day over distinct rows: count, distinct senders, raw volume.
WITH d AS (SELECT DISTINCT * FROM token_transfers)
SELECT blockchain, contract_address AS token_address, CAST(timezone('UTC', block_time) AS DATE) AS day,
       COUNT(*) AS transfers, COUNT(DISTINCT from_address) AS distinct_senders,
       CAST(SUM(amount_raw) AS DECIMAL(38,0)) AS volume_raw
FROM d GROUP BY 1, 2, 3
