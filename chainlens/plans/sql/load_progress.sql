-- Per load: highest, lowest and number of distinct ledger blocks.
SELECT load_table, MAX(block_number) AS cursor, MIN(block_number) AS first_block, COUNT(DISTINCT block_number) AS blocks_loaded FROM load_ledger GROUP BY 1
