-- Per trader and day over distinct trades: count, pairs as written, chains, USD volume.
WITH d AS (SELECT DISTINCT * FROM dex_trades)
SELECT tx_from, CAST(timezone('UTC', block_time) AS DATE) AS day, COUNT(*) AS trades,
       COUNT(DISTINCT token_pair) AS pairs, COUNT(DISTINCT blockchain) AS chains, SUM(amount_usd) AS volume_usd
FROM d GROUP BY 1, 2
