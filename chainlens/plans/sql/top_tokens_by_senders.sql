-- Per chain and day, the ten tokens with the most distinct senders.
WITH t AS (SELECT blockchain, CAST(timezone('UTC', block_time) AS DATE) AS day, contract_address AS token_address,
                  COUNT(DISTINCT from_address) AS distinct_senders FROM token_transfers GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY blockchain, day ORDER BY distinct_senders DESC, token_address) AS INTEGER) AS rank FROM t)
SELECT blockchain, day, rank, token_address, distinct_senders FROM r WHERE rank <= 10
