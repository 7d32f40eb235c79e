-- Daily USD volume of the stable/wrapped pair on uniswap ethereum from 2025-12-24 on.
SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, SUM(amount_usd) AS volume_usd
FROM dex_trades
WHERE blockchain = 'ethereum' AND project = 'uniswap' AND token_pair IN ('USDC-WETH', 'WETH-USDC')
  AND block_time >= TIMESTAMPTZ '2025-12-24 00:00:00+00'
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
