-- Per block day: log rows with a readable block and a header, rows over an hour late, largest lag.
WITH items AS (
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
logs AS (SELECT ('0x' || regexp_replace(block_number, '^0[xX]', ''))::BIGINT AS block_number, fetched_at FROM chain_logs
         WHERE coalesce(regexp_full_match(block_number, '(0[xX])?0*[0-9a-fA-F]{1,15}'), false)),
lagged AS (SELECT h.block_time, epoch(l.fetched_at)::BIGINT - epoch(h.block_time)::BIGINT AS lag
           FROM logs l JOIN block_times h USING (block_number))
SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, COUNT(*) AS log_rows,
       COUNT(*) FILTER (WHERE lag > 3600) AS late_rows, MAX(lag) AS max_lag_seconds
FROM lagged GROUP BY 1
