-- 50 most frequent ordered pairs of the stable token on ethereum since 2025-11-01, distinct rows.
WITH d AS (SELECT DISTINCT * FROM token_transfers
           WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5') AND block_time >= TIMESTAMPTZ '2025-11-01 00:00:00+00')
SELECT from_address, to_address, COUNT(*) AS transfers, CAST(SUM(amount_raw) AS DECIMAL(38,0)) AS total_raw
FROM d GROUP BY 1, 2
ORDER BY transfers DESC, total_raw DESC NULLS LAST, from_address, to_address LIMIT 50
