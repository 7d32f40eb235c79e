-- Exact distinct senders of the stable token per day on every chain, newest 30 days since 2025-10.
SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, COUNT(DISTINCT from_address) AS daily_active_senders
FROM token_transfers
WHERE contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5') AND block_month >= DATE '2025-10-01'
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
