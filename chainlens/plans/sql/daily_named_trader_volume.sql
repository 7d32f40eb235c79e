-- Per day from 2025-12-24 on, the top 20 named traders of the stable/wrapped pair.
WITH g AS (SELECT CAST(timezone('UTC', dt.block_time) AS DATE) AS day, dt.tx_from, l.name, COUNT(*) AS tx_count,
                  SUM(dt.amount_usd) AS volume_usd
           FROM dex_trades dt JOIN ens_labels l ON dt.tx_from = l.address
           WHERE dt.token_pair IN ('USDC-WETH', 'WETH-USDC') AND dt.block_time >= TIMESTAMPTZ '2025-12-24 00:00:00+00'
           GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY volume_usd DESC NULLS LAST, tx_from ASC, name ASC NULLS FIRST) AS rk FROM g)
SELECT day, tx_from, name, tx_count, volume_usd FROM r WHERE rk <= 20
