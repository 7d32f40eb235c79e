-- Distinct stable-token ethereum senders over each trailing 7-day window, every day from first to last.
WITH s AS (SELECT DISTINCT from_address, CAST(timezone('UTC', block_time) AS DATE) AS d
           FROM token_transfers WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5')),
cal AS (SELECT CAST(g AS DATE) AS day FROM (SELECT MIN(d) lo, MAX(d) hi FROM s),
        generate_series(lo, hi, INTERVAL 1 DAY) t(g))
SELECT cal.day, COUNT(DISTINCT s.from_address) AS active_senders_7d
FROM cal LEFT JOIN s ON s.d BETWEEN cal.day - 6 AND cal.day
GROUP BY 1
