-- Blocks with valid stable-token Transfer logs but no valid header item.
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
block_times AS (SELECT block_number, MIN(block_time) AS block_time FROM parsed GROUP BY 1)
SELECT block_number, COUNT(*) AS logs FROM valid
WHERE addr = '25b3b5f71d2209b308c82f53e52378331409fcc5' AND tps[1] = 'ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef' AND block_number NOT IN (SELECT block_number FROM block_times)
GROUP BY 1
