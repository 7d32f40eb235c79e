-- Every stable-token ethereum row in the latest block that has one.
SELECT * FROM token_transfers
WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5')
  AND block_number = (SELECT MAX(block_number) FROM token_transfers WHERE blockchain = 'ethereum' AND contract_address = from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5'))
