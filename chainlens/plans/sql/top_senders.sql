-- Top 20 senders of the stable token on ethereum since 2025-11-24.
SELECT from_address AS sender, COUNT(*) AS tx_count, CAST(SUM(amount_raw) AS DECIMAL(38,0)) AS total_sent
FROM token_transfers
WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5') AND block_time >= TIMESTAMPTZ '2025-11-24 00:00:00+00'
GROUP BY 1 ORDER BY total_sent DESC, sender ASC LIMIT 20
