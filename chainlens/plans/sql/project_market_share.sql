-- Each project's share of its chain's daily USD volume over distinct priced trades.
WITH d AS (SELECT DISTINCT * FROM dex_trades WHERE amount_usd IS NOT NULL),
g AS (SELECT blockchain, CAST(timezone('UTC', block_time) AS DATE) AS day, project, SUM(amount_usd) AS volume_usd FROM d GROUP BY 1, 2, 3)
SELECT *, volume_usd / SUM(volume_usd) OVER (PARTITION BY blockchain, day) AS share FROM g
