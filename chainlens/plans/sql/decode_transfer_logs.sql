-- Every well-formed ERC-20 Transfer log decoded, lowest block per log key.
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
tr AS (
  SELECT tx_hash, log_index, block_number, from_hex(addr) AS token_address,
         from_hex(substr(tps[2], 25)) AS from_address, from_hex(substr(tps[3], 25)) AS to_address, dat AS w
  FROM valid WHERE tps[1] = 'ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef' AND len(tps) = 3 AND length(dat) = 64 ),
tr1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index
                 ORDER BY block_number, token_address, from_address, to_address, w) AS rn FROM tr) WHERE rn = 1),
decoded AS (
  SELECT token_address, tx_hash, log_index, block_number, from_address, to_address,
         CASE WHEN w < '000000000000000000000000000000004b3b4ca85a86c47a098a224000000000' THEN ('0x' || substr(w, 33))::UHUGEINT::DECIMAL(38,0) END AS amount_raw, from_hex(w) AS amount_raw_word
  FROM tr1)
SELECT * FROM decoded
