-- Addresses with two or more distinct trimmed, lower-cased owners on one chain.
SELECT blockchain, address, list_sort(list(DISTINCT lower(regexp_replace(account_owner, '^\s+|\s+$', '', 'g')))) AS owners,
       COUNT(*) AS label_rows
FROM owner_labels GROUP BY 1, 2
HAVING COUNT(DISTINCT lower(regexp_replace(account_owner, '^\s+|\s+$', '', 'g'))) >= 2
