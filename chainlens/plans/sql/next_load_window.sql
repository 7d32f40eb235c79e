-- Next transfer-load window (cursor, 100-block lookback) and the valid stable-token Transfer logs in it.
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
b AS (SELECT (SELECT MAX(block_number) FROM load_ledger WHERE load_table = 'erc20_transfers') AS cursor,
             (SELECT MAX(('0x' || regexp_replace(block_number, '^0[xX]', ''))::BIGINT) FROM chain_logs
              WHERE coalesce(regexp_full_match(block_number, '(0[xX])?0*[0-9a-fA-F]{1,15}'), false)) AS head),
w AS (SELECT cursor, CASE WHEN cursor IS NULL THEN head - 100 ELSE greatest(cursor, head - 100) END AS start_block, head AS end_block FROM b)
SELECT 'erc20_transfers' AS load_table, cursor, start_block, end_block,
       (SELECT COUNT(*) FROM valid WHERE addr = '25b3b5f71d2209b308c82f53e52378331409fcc5' AND tps[1] = 'ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
          AND block_number BETWEEN w.start_block AND w.end_block) AS pending_logs
FROM w
