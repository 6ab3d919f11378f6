WITH c AS (
    SELECT book, repeat('0', greatest(9 - length(claim_number), 0)) || claim_number AS claim_key,
           CAST(sum(CASE WHEN cost_type = 'Payment' THEN coalesce(amount, 0)
                WHEN cost_type = 'Reserve' THEN coalesce(amount, 0)
                WHEN cost_type = 'RecoveryReserve' THEN -coalesce(amount, 0)
                WHEN cost_type = 'Recovery' AND line_category_code IN ('salvage_Ins', 'subrog_Ins', 'excesscoll_Ins', 'othercoll_Ins') THEN coalesce(amount, 0)
                WHEN cost_type = 'Recovery' THEN -coalesce(amount, 0)
                ELSE 0 END) AS DECIMAL(20,4)) AS incurred, count(*) AS lines
    FROM claim_txn GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY book ORDER BY incurred DESC, claim_key ASC) AS rk FROM c)
SELECT book, claim_key, incurred, lines, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 100
