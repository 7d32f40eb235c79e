-- End-of-day running balances of stable-token addresses on days they moved.
WITH d AS (SELECT DISTINCT * FROM token_transfers WHERE amount_raw IS NOT NULL AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5')),
m AS (SELECT blockchain, contract_address, to_address AS address, CAST(timezone('UTC', block_time) AS DATE) AS day, amount_raw AS delta FROM d
      UNION ALL SELECT blockchain, contract_address, from_address, CAST(timezone('UTC', block_time) AS DATE), -amount_raw FROM d),
daily AS (SELECT blockchain, contract_address AS token_address, address, day, CAST(SUM(delta) AS DECIMAL(38,0)) AS net_change
          FROM m GROUP BY 1, 2, 3, 4)
SELECT *, CAST(SUM(net_change) OVER (PARTITION BY blockchain, token_address, address ORDER BY day) AS DECIMAL(38,0)) AS balance_end
FROM daily
