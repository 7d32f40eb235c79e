-- Ethereum (block, warehouse time) pairs whose time differs from the header time or lack a header.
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
wh AS (SELECT block_number, block_time AS warehouse_time, COUNT(*) AS transfer_rows FROM token_transfers
       WHERE blockchain = 'ethereum' GROUP BY 1, 2)
SELECT wh.block_number, wh.warehouse_time, h.block_time AS header_time, wh.transfer_rows
FROM wh LEFT JOIN block_times h USING (block_number)
WHERE h.block_time IS NULL OR h.block_time <> wh.warehouse_time
