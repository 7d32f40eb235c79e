-- Swaps store after a backfill of the whole block span of the logs.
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
sw AS (
  SELECT tx_hash, log_index, block_number, from_hex(addr) AS pool_address,
         from_hex(substr(tps[2], 25)) AS sender, from_hex(substr(tps[3], 25)) AS recipient, dat
  FROM valid WHERE tps[1] = 'c42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67' AND len(tps) = 3 AND length(dat) = 320 AND addr = 'e4c853efc7e3bfa7ed079c450d0e8a889479d3ab' ),
sw1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index
                 ORDER BY block_number, pool_address, sender, recipient, dat) AS rn FROM sw) WHERE rn = 1),
decoded AS (
  SELECT pool_address, tx_hash, log_index, block_number, sender, recipient,
         CASE WHEN substr(substr(dat, 1, 64), 1, 1) >= '8' THEN (CASE WHEN translate(substr(dat, 1, 64), '0123456789abcdef', 'fedcba9876543210') < '000000000000000000000000000000004b3b4ca85a86c47a098a223fffffffff' THEN (-(('0x' || substr(translate(substr(dat, 1, 64), '0123456789abcdef', 'fedcba9876543210'), 33))::UHUGEINT::HUGEINT + 1))::DECIMAL(38,0) END) ELSE CASE WHEN substr(dat, 1, 64) < '000000000000000000000000000000004b3b4ca85a86c47a098a224000000000' THEN ('0x' || substr(substr(dat, 1, 64), 33))::UHUGEINT::DECIMAL(38,0) END END AS amount0_raw, from_hex(substr(dat, 1, 64)) AS amount0_raw_word,
         CASE WHEN substr(substr(dat, 65, 64), 1, 1) >= '8' THEN (CASE WHEN translate(substr(dat, 65, 64), '0123456789abcdef', 'fedcba9876543210') < '000000000000000000000000000000004b3b4ca85a86c47a098a223fffffffff' THEN (-(('0x' || substr(translate(substr(dat, 65, 64), '0123456789abcdef', 'fedcba9876543210'), 33))::UHUGEINT::HUGEINT + 1))::DECIMAL(38,0) END) ELSE CASE WHEN substr(dat, 65, 64) < '000000000000000000000000000000004b3b4ca85a86c47a098a224000000000' THEN ('0x' || substr(substr(dat, 65, 64), 33))::UHUGEINT::DECIMAL(38,0) END END AS amount1_raw, from_hex(substr(dat, 65, 64)) AS amount1_raw_word,
         CASE WHEN substr(dat, 129, 64) < '000000000000000000000000000000004b3b4ca85a86c47a098a224000000000' THEN ('0x' || substr(substr(dat, 129, 64), 33))::UHUGEINT::DECIMAL(38,0) END AS sqrt_price_x96, from_hex(substr(dat, 129, 64)) AS sqrt_price_x96_word,
         CASE WHEN substr(dat, 193, 64) < '000000000000000000000000000000004b3b4ca85a86c47a098a224000000000' THEN ('0x' || substr(substr(dat, 193, 64), 33))::UHUGEINT::DECIMAL(38,0) END AS liquidity, from_hex(substr(dat, 193, 64)) AS liquidity_word,
         (CASE WHEN substr(substr(dat, 257, 64), 1, 1) >= '8' THEN (CASE WHEN translate(substr(dat, 257, 64), '0123456789abcdef', 'fedcba9876543210') < '000000000000000000000000000000004b3b4ca85a86c47a098a223fffffffff' THEN (-(('0x' || substr(translate(substr(dat, 257, 64), '0123456789abcdef', 'fedcba9876543210'), 33))::UHUGEINT::HUGEINT + 1))::DECIMAL(38,0) END) ELSE CASE WHEN substr(dat, 257, 64) < '000000000000000000000000000000004b3b4ca85a86c47a098a224000000000' THEN ('0x' || substr(substr(dat, 257, 64), 33))::UHUGEINT::DECIMAL(38,0) END END)::INTEGER AS tick
  FROM sw1),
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
SELECT d.pool_address, d.tx_hash, d.log_index, d.block_number, h.block_time, d.sender, d.recipient, d.amount0_raw, d.amount0_raw_word, d.amount1_raw, d.amount1_raw_word, d.sqrt_price_x96, d.sqrt_price_x96_word, d.liquidity, d.liquidity_word, d.tick, CAST(date_trunc('month', timezone('UTC', h.block_time)) AS DATE) AS block_month FROM decoded d JOIN block_times h USING (block_number)
