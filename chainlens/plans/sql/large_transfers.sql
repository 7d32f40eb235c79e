-- Distinct stable-token ethereum rows of at least 100,000 tokens (6 decimals).
SELECT DISTINCT * FROM token_transfers
WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5') AND amount_raw >= 100000000000
