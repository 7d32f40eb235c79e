-- Raw stable-token Transfer logs with a readable block number (whole span), unchanged.
SELECT address, topics, data, block_number, tx_hash, log_index, fetched_at FROM chain_logs
WHERE coalesce(regexp_full_match(address, '(0[xX])?[0-9a-fA-F]{40}'), false)
  AND lower(regexp_replace(address, '^0[xX]', '')) = '25b3b5f71d2209b308c82f53e52378331409fcc5'
  AND lower(regexp_replace(topics[1], '^0[xX]', '')) = 'ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
  AND coalesce(regexp_full_match(block_number, '(0[xX])?0*[0-9a-fA-F]{1,15}'), false)
