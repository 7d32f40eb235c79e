-- Brute force: for each token day, addresses (not zero) whose balance up to that day is positive.
WITH d AS (SELECT DISTINCT * FROM token_transfers),
m AS (SELECT blockchain, contract_address, to_address AS address, CAST(timezone('UTC', block_time) AS DATE) AS day, amount_raw AS delta FROM d WHERE amount_raw IS NOT NULL
      UNION ALL SELECT blockchain, contract_address, from_address, CAST(timezone('UTC', block_time) AS DATE), -amount_raw FROM d WHERE amount_raw IS NOT NULL),
days AS (SELECT DISTINCT blockchain, contract_address, CAST(timezone('UTC', block_time) AS DATE) AS day FROM d WHERE amount_raw IS NOT NULL),
bal AS (SELECT days.blockchain, days.contract_address, days.day, m.address, SUM(m.delta) AS b
        FROM days JOIN m ON m.blockchain = days.blockchain AND m.contract_address = days.contract_address AND m.day <= days.day
        WHERE m.address <> from_hex('0000000000000000000000000000000000000000')
        GROUP BY 1, 2, 3, 4)
SELECT days.blockchain, days.contract_address AS token_address, days.day,
       COUNT(bal.address) FILTER (WHERE bal.b > 0) AS holders
FROM days LEFT JOIN bal USING (blockchain, contract_address, day)
GROUP BY 1, 2, 3
