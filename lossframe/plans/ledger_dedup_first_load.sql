WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at) AS rn,
           count(*) OVER (PARTITION BY txn_id) AS copies
    FROM claim_txn
)
SELECT txn_id, claim_number, book, cost_type, amount, transaction_date_id, loaded_at,
       CAST(copies AS INTEGER) AS copies
FROM r WHERE rn = 1
