-- The daily dashboard made at once from all logs, without keys whose copies at their lowest block contradict each other.
WITH checked AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(regexp_full_match(address, '(0[xX])?[0-9a-fA-F]{40}'), false) THEN 'bad_address'
      WHEN topics IS NULL OR len(topics) > 4
           OR len(list_filter(topics, lambda t: NOT coalesce(regexp_full_match(t, '(0[xX])?[0-9a-fA-F]{64}'), false))) > 0 THEN 'bad_topic'
      WHEN NOT coalesce(regexp_full_match(data, '0[xX]([0-9a-fA-F]{64})*'), false) THEN 'bad_data'
      WHEN NOT coalesce(regexp_full_match(tx_hash, '(0[xX])?[0-9a-fA-F]{64}'), false) THEN 'bad_tx_hash'
      WHEN NOT coalesce(regexp_full_match(block_number, '(0[xX])?0*[0-9a-fA-F]{1,15}'), false) THEN 'bad_block_number'
      WHEN NOT coalesce(regexp_full_match(log_index, '(0[xX])?0*[0-9a-fA-F]{1,15}'), false) THEN 'bad_log_index'
      WHEN lower(regexp_replace(topics[1], '^0[xX]', '')) = 'ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
           AND NOT ((len(topics) = 3 AND length(data) = 66) OR (len(topics) = 4 AND length(data) = 2)) THEN 'bad_transfer_layout'
      WHEN lower(regexp_replace(topics[1], '^0[xX]', '')) = 'c42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67'
           AND NOT (len(topics) = 3 AND length(data) = 322) THEN 'bad_swap_layout'
    END AS reason
  FROM chain_logs),
valid AS (
  SELECT from_hex(lower(regexp_replace(tx_hash, '^0[xX]', ''))) AS tx_hash,
         ('0x' || regexp_replace(log_index, '^0[xX]', ''))::BIGINT AS log_index,
         ('0x' || regexp_replace(block_number, '^0[xX]', ''))::BIGINT AS block_number,
         lower(regexp_replace(address, '^0[xX]', '')) AS addr,
         list_transform(topics, lambda t: lower(regexp_replace(t, '^0[xX]', ''))) AS tps,
         lower(substr(data, 3)) AS dat, fetched_at
  FROM checked WHERE reason IS NULL),
copies AS (
  SELECT DISTINCT tx_hash, log_index, block_number, tps, dat FROM valid
  WHERE len(tps) = 3 AND ((tps[1] = 'ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef' AND addr = '25b3b5f71d2209b308c82f53e52378331409fcc5')
     OR (tps[1] = 'c42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67' AND addr = 'e4c853efc7e3bfa7ed079c450d0e8a889479d3ab'))),
lowest AS (SELECT * FROM copies QUALIFY block_number = min(block_number) OVER (PARTITION BY tx_hash, log_index, tps[1])),
agreed AS (SELECT * FROM lowest QUALIFY count(*) OVER (PARTITION BY tx_hash, log_index, tps[1]) = 1),
items AS (
  SELECT batch_id, unnest(from_json(response, '[{"result": {"number": "VARCHAR", "hash": "VARCHAR", "parentHash": "VARCHAR", "timestamp": "VARCHAR", "gasUsed": "VARCHAR", "baseFeePerGas": "VARCHAR"}}]')) AS item
  FROM header_batches),
parsed AS (
  SELECT batch_id, ('0x' || regexp_replace(item.result.number, '^0[xX]', ''))::BIGINT AS block_number,
         to_timestamp(('0x' || regexp_replace(item.result.timestamp, '^0[xX]', ''))::BIGINT) AS block_time,
         from_hex(lower(regexp_replace(item.result.hash, '^0[xX]', ''))) AS block_hash,
         from_hex(lower(regexp_replace(item.result.parentHash, '^0[xX]', ''))) AS parent_hash,
         ('0x' || regexp_replace(item.result.gasUsed, '^0[xX]', ''))::BIGINT AS gas_used,
         CASE WHEN item.result.baseFeePerGas IS NOT NULL THEN ('0x' || regexp_replace(item.result.baseFeePerGas, '^0[xX]', ''))::BIGINT END AS base_fee_per_gas
  FROM items
  WHERE item.result IS NOT NULL
    AND coalesce(regexp_full_match(item.result.number, '(0[xX])?0*[0-9a-fA-F]{1,15}'), false)
    AND coalesce(regexp_full_match(item.result.timestamp, '(0[xX])?0*[0-9a-fA-F]{1,15}'), false)),
block_times AS (SELECT block_number, MIN(block_time) AS block_time FROM parsed GROUP BY 1),
timed AS (SELECT a.*, CAST(timezone('UTC', h.block_time) AS DATE) AS day FROM agreed a JOIN block_times h USING (block_number)),
transfers AS (
  SELECT day, tx_hash, log_index, block_number, from_hex(substr(tps[2], 25)) AS from_address, from_hex(substr(tps[3], 25)) AS to_address,
         ('0x' || substr(dat, 33))::UHUGEINT::DECIMAL(38,0) AS amount_raw
  FROM timed WHERE length(dat) = 64),
swaps AS (
  SELECT day, CASE WHEN dat < '8' THEN ('0x' || substr(dat, 33, 32))::UHUGEINT::DECIMAL(38,0)
                   ELSE ('0x' || substr(translate(dat, '0123456789abcdef', 'fedcba9876543210'), 33, 32))::UHUGEINT::DECIMAL(38,0) + 1 END AS amount
  FROM timed WHERE length(dat) = 320),
expected AS (
  SELECT DISTINCT * FROM token_transfers WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5')),
unmatched AS (
  SELECT coalesce(t.day, CAST(timezone('UTC', e.block_time::TIMESTAMPTZ) AS DATE)) AS day, count(*) AS unmatched
  FROM transfers t FULL OUTER JOIN expected e ON t.tx_hash = e.tx_hash AND t.log_index = e.evt_index
  WHERE NOT coalesce(t.block_number = e.block_number AND t.from_address = e.from_address AND t.to_address = e.to_address
                     AND t.amount_raw = e.amount_raw, false)
  GROUP BY 1),
sent AS (
  SELECT day, count(*) AS transfers, sum(amount_raw) AS volume_usdc, count(DISTINCT from_address) AS active_senders FROM transfers GROUP BY 1),
firsts AS (SELECT day, count(*) AS new_senders FROM (SELECT min(day) AS day FROM transfers GROUP BY from_address) GROUP BY 1),
swapped AS (SELECT day, count(*) AS swaps, sum(amount) AS pool_volume_raw FROM swaps GROUP BY 1)
SELECT day, coalesce(transfers, 0) AS transfers, coalesce(volume_usdc, 0) AS volume_usdc, coalesce(active_senders, 0) AS active_senders,
       coalesce(new_senders, 0) AS new_senders, coalesce(swaps, 0) AS swaps, coalesce(pool_volume_raw, 0) AS pool_volume_raw,
       coalesce(unmatched, 0) AS unmatched
FROM sent FULL OUTER JOIN firsts USING (day) FULL OUTER JOIN swapped USING (day) FULL OUTER JOIN unmatched USING (day)
