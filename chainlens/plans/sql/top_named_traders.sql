-- Top 20 named traders of the stable/wrapped pair by USD volume from 2025-12-24 on.
SELECT dt.tx_from, l.name, COUNT(*) AS tx_count, SUM(dt.amount_usd) AS volume_usd
FROM dex_trades dt JOIN ens_labels l ON dt.tx_from = l.address
WHERE dt.token_pair IN ('USDC-WETH', 'WETH-USDC') AND dt.block_time >= TIMESTAMPTZ '2025-12-24 00:00:00+00'
GROUP BY 1, 2 ORDER BY volume_usd DESC NULLS LAST, tx_from ASC, name ASC NULLS FIRST LIMIT 20
