WITH lines AS (
    SELECT t.*, tc.cal_date AS transaction_date, tc.cal_year AS txn_year,
           lc.cal_date AS loss_date, lc.cal_year AS loss_year,
           CASE WHEN cost_type = 'Payment' THEN coalesce(amount, 0)
                WHEN cost_type = 'Reserve' THEN coalesce(amount, 0)
                WHEN cost_type = 'RecoveryReserve' THEN -coalesce(amount, 0)
                WHEN cost_type = 'Recovery' AND line_category_code IN ('salvage_Ins', 'subrog_Ins', 'excesscoll_Ins', 'othercoll_Ins') THEN coalesce(amount, 0)
                WHEN cost_type = 'Recovery' THEN -coalesce(amount, 0)
                ELSE 0 END AS signed,
           CASE WHEN cost_type IN ('Payment', 'Recovery') THEN 1 ELSE 0 END AS is_pay
    FROM claim_txn t
    JOIN cal_day tc ON tc.date_id = t.transaction_date_id
    JOIN cal_day lc ON lc.date_id = t.loss_date_id
    WHERE t.status_id = 1 AND t.status_code = 'submitted'
      AND coalesce(t.line_of_business, '') <> 'Legal Protection'
      AND tc.cal_date <= DATE '2026-06-30'
)
SELECT book, CAST(date_trunc('month', loss_date) AS DATE) AS row_date,
       CAST((year(transaction_date) - year(loss_date)) * 12 + month(transaction_date) - month(loss_date) + 1 AS INTEGER) AS dev_period,
       CAST(coalesce(sum(CASE WHEN cost_type = 'Payment' THEN amount END), 0) AS DECIMAL(20,4)) AS payment_mov,
       CAST(coalesce(sum(CASE WHEN cost_type = 'Reserve' THEN amount END), 0) AS DECIMAL(20,4)) AS reserve_mov,
       CAST(coalesce(sum(CASE WHEN cost_type = 'Recovery' THEN amount END), 0) AS DECIMAL(20,4)) AS recovery_mov,
       CAST(coalesce(sum(CASE WHEN cost_type = 'RecoveryReserve' THEN amount END), 0) AS DECIMAL(20,4)) AS recovery_reserve_mov,
       CAST(coalesce(sum(CASE WHEN cost_type IS NULL OR cost_type NOT IN ('Payment', 'Reserve', 'Recovery', 'RecoveryReserve') THEN amount END), 0) AS DECIMAL(20,4)) AS other_mov
FROM lines GROUP BY 1, 2, 3
