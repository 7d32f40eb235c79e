-- Received minus sent per chain, token and address over distinct rows with amounts.
WITH d AS (SELECT DISTINCT * FROM token_transfers WHERE amount_raw IS NOT NULL),
m AS (SELECT blockchain, contract_address, to_address AS address, amount_raw AS delta, 1 AS i, 0 AS o FROM d
      UNION ALL SELECT blockchain, contract_address, from_address, -amount_raw, 0, 1 FROM d)
SELECT blockchain, contract_address AS token_address, address, CAST(SUM(delta) AS DECIMAL(38,0)) AS balance_raw,
       SUM(i)::BIGINT AS transfers_in, SUM(o)::BIGINT AS transfers_out
FROM m GROUP BY 1, 2, 3
