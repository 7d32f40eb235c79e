-- Every row from November 2025 onward.
SELECT * FROM token_transfers WHERE block_time >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
