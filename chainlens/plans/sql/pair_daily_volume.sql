-- Distinct trades and USD volume per chain, project, merged pair and day.
WITH d AS (SELECT DISTINCT * FROM dex_trades WHERE token_pair IS NOT NULL)
SELECT blockchain, project, array_to_string(list_sort(string_split(token_pair, '-')), '-') AS pair,
       CAST(timezone('UTC', block_time) AS DATE) AS day, COUNT(*) AS trades, SUM(amount_usd) AS volume_usd
FROM d GROUP BY 1, 2, 3, 4
