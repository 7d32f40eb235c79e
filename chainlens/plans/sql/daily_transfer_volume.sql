-- Raw daily volume of the stable token on ethereum, newest 30 days since 2025-10.
SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, CAST(SUM(amount_raw) AS DECIMAL(38,0)) AS volume_usdc
FROM token_transfers
WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5') AND block_month >= DATE '2025-10-01'
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
