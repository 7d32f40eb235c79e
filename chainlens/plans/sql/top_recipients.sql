-- Top 20 recipients of the stable token on ethereum since 2025-11-24.
SELECT to_address AS recipient, COUNT(*) AS tx_count, CAST(SUM(amount_raw) AS DECIMAL(38,0)) AS total_received
FROM token_transfers
WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5') AND block_time >= TIMESTAMPTZ '2025-11-24 00:00:00+00'
GROUP BY 1 ORDER BY total_received DESC, recipient ASC LIMIT 20
