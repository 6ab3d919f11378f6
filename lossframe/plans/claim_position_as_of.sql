WITH lines AS (
    SELECT repeat('0', greatest(9 - length(t.claim_number), 0)) || t.claim_number AS claim_key,
           CASE WHEN cost_type = 'Payment' THEN coalesce(amount, 0)
                WHEN cost_type = 'Reserve' THEN coalesce(amount, 0)
                WHEN cost_type = 'RecoveryReserve' THEN -coalesce(amount, 0)
                WHEN cost_type = 'Recovery' AND line_category_code IN ('salvage_Ins', 'subrog_Ins', 'excesscoll_Ins', 'othercoll_Ins') THEN coalesce(amount, 0)
                WHEN cost_type = 'Recovery' THEN -coalesce(amount, 0)
                ELSE 0 END AS signed, CASE WHEN cost_type IN ('Payment', 'Recovery') THEN 1 ELSE 0 END AS is_pay
    FROM claim_txn t JOIN cal_day tc ON tc.date_id = t.transaction_date_id
    WHERE t.status_id = 1 AND t.status_code = 'submitted'
      AND coalesce(t.line_of_business, '') <> 'Legal Protection' AND tc.cal_date <= DATE '2026-06-30'
),
pos AS (
    SELECT claim_key, sum(CASE WHEN is_pay = 1 THEN signed ELSE 0 END) AS paid,
           sum(CASE WHEN is_pay = 0 THEN signed ELSE 0 END) AS outstanding
    FROM lines GROUP BY claim_key
),
st AS (
    SELECT claim_number, min(claim_state) AS claim_state FROM claim_hist
    WHERE retired_flag = 0 AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00'
    GROUP BY claim_number
)
SELECT pos.claim_key, CAST(paid AS DECIMAL(20,2)) AS paid, CAST(outstanding AS DECIMAL(20,2)) AS outstanding,
       CAST(paid + outstanding AS DECIMAL(20,2)) AS incurred, st.claim_state
FROM pos LEFT JOIN st ON st.claim_number = pos.claim_key
