-- Exact distinct traders per merged pair and day.
SELECT array_to_string(list_sort(string_split(token_pair, '-')), '-') AS pair,
       CAST(timezone('UTC', block_time) AS DATE) AS day, COUNT(DISTINCT tx_from) AS traders
FROM dex_trades WHERE token_pair IS NOT NULL GROUP BY 1, 2
