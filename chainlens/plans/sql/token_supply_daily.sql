-- Daily minted and burned amounts per token and the running net change.
WITH d AS (SELECT DISTINCT * FROM token_transfers WHERE amount_raw IS NOT NULL),
z AS (SELECT from_hex('0000000000000000000000000000000000000000') AS zero),
daily AS (SELECT blockchain, contract_address AS token_address, CAST(timezone('UTC', block_time) AS DATE) AS day,
                 CAST(SUM(CASE WHEN from_address = zero THEN amount_raw ELSE 0 END) AS DECIMAL(38,0)) AS minted,
                 CAST(SUM(CASE WHEN to_address = zero THEN amount_raw ELSE 0 END) AS DECIMAL(38,0)) AS burned
          FROM d, z WHERE from_address = zero OR to_address = zero GROUP BY 1, 2, 3)
SELECT *, CAST(minted - burned AS DECIMAL(38,0)) AS net_supply_change,
       CAST(SUM(minted - burned) OVER (PARTITION BY blockchain, token_address ORDER BY day) AS DECIMAL(38,0)) AS cumulative_supply_change
FROM daily
