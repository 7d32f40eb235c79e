-- Weekly (Monday) cohorts of stable-token ethereum senders and their activity in later weeks.
WITH sw AS (SELECT DISTINCT from_address, date_trunc('week', CAST(timezone('UTC', block_time) AS DATE)) AS week
            FROM token_transfers WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5')),
c AS (SELECT from_address, MIN(week) AS cohort_week FROM sw GROUP BY 1),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(c.cohort_week AS DATE) AS cohort_week, CAST(datediff('day', c.cohort_week, sw.week) / 7 AS INTEGER) AS week_offset,
       sizes.cohort_size, COUNT(*) AS active_senders
FROM sw JOIN c USING (from_address) JOIN sizes USING (cohort_week)
GROUP BY 1, 2, 3
