-- Daily stable-token flows into and out of each normalised ethereum owner, internal moves excluded.
WITH o AS (SELECT DISTINCT address, lower(regexp_replace(account_owner, '^\s+|\s+$', '', 'g')) AS owner
           FROM owner_labels WHERE blockchain = 'ethereum'),
d AS (SELECT DISTINCT * FROM token_transfers WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5') AND amount_raw IS NOT NULL),
owners AS (SELECT DISTINCT owner FROM o),
f AS (SELECT CAST(timezone('UTC', d.block_time) AS DATE) AS day, ow.owner, d.amount_raw,
             EXISTS (SELECT 1 FROM o WHERE o.address = d.to_address AND o.owner = ow.owner) AS to_in,
             EXISTS (SELECT 1 FROM o WHERE o.address = d.from_address AND o.owner = ow.owner) AS from_in
      FROM d JOIN owners ow ON ow.owner IN (SELECT owner FROM o WHERE o.address IN (d.from_address, d.to_address)))
SELECT day, owner,
       CAST(SUM(CASE WHEN to_in AND NOT from_in THEN amount_raw ELSE 0 END) AS DECIMAL(38,0)) AS inflow,
       CAST(SUM(CASE WHEN from_in AND NOT to_in THEN amount_raw ELSE 0 END) AS DECIMAL(38,0)) AS outflow,
       CAST(SUM(CASE WHEN to_in AND NOT from_in THEN amount_raw ELSE 0 END) - SUM(CASE WHEN from_in AND NOT to_in THEN amount_raw ELSE 0 END) AS DECIMAL(38,0)) AS netflow
FROM f WHERE to_in <> from_in GROUP BY 1, 2
