WITH lines AS (
    SELECT t.book, lc.cal_year AS loss_year,
           repeat('0', greatest(9 - length(t.claim_number), 0)) || t.claim_number AS claim_key,
           CASE WHEN cost_type = 'Payment' THEN coalesce(amount, 0)
                WHEN cost_type = 'Recovery' AND line_category_code IN ('salvage_Ins', 'subrog_Ins', 'excesscoll_Ins', 'othercoll_Ins') THEN coalesce(amount, 0)
                WHEN cost_type = 'Recovery' THEN -coalesce(amount, 0) ELSE 0 END AS pay,
           CASE WHEN cost_type = 'Reserve' THEN coalesce(amount, 0)
                WHEN cost_type = 'RecoveryReserve' THEN -coalesce(amount, 0) ELSE 0 END AS est
    FROM claim_txn t
    JOIN cal_day tc ON tc.date_id = t.transaction_date_id
    JOIN cal_day lc ON lc.date_id = t.loss_date_id
    WHERE t.status_id = 1 AND t.status_code = 'submitted'
      AND coalesce(t.line_of_business, '') <> 'Legal Protection' AND tc.cal_date <= DATE '2026-06-30'
)
SELECT book, CAST(loss_year AS INTEGER) AS loss_year, count(DISTINCT claim_key) AS claims,
       CAST(sum(pay) AS DECIMAL(20,2)) AS paid, CAST(sum(pay + est) AS DECIMAL(20,2)) AS incurred,
       CASE WHEN CAST(sum(pay + est) AS DECIMAL(20,2)) <> 0
            THEN CAST(CAST(sum(pay) AS DECIMAL(20,2)) AS DOUBLE) / CAST(CAST(sum(pay + est) AS DECIMAL(20,2)) AS DOUBLE) END AS paid_to_incurred
FROM lines GROUP BY book, loss_year
