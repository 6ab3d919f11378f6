WITH l AS (
    SELECT t.*, c.cal_date AS transaction_date,
           CASE WHEN t.book = 'property'
                THEN upper(t.line_category_code) IN ('SALVAGE_INS', 'SUBROG_INS', 'EXCESSCOLL_INS', 'OTHERCOLL_INS')
                ELSE t.line_category_code IN ('salvage_Ins', 'subrog_Ins', 'excesscoll_Ins', 'othercoll_Ins') END AS listed
    FROM claim_txn t JOIN cal_day c ON c.date_id = t.transaction_date_id
    WHERE t.status_id = 1 AND t.status_code = 'submitted'
      AND coalesce(t.line_of_business, '') <> 'Legal Protection'
      AND c.cal_date <= DATE '2026-06-30'
),
s AS (
    SELECT txn_id, claim_number, book, transaction_date,
           CAST(CASE WHEN cost_type = 'Payment' THEN amount ELSE 0 END AS DECIMAL(20,4)) AS payment,
           CAST(CASE WHEN cost_type = 'Reserve' THEN amount ELSE 0 END AS DECIMAL(20,4)) AS reserve,
           CAST(CASE WHEN cost_type = 'Recovery' AND listed THEN amount
                     WHEN cost_type = 'Recovery' THEN -amount ELSE 0 END AS DECIMAL(20,4)) AS recovery,
           CAST(CASE WHEN cost_type = 'RecoveryReserve' THEN -amount ELSE 0 END AS DECIMAL(20,4)) AS recovery_reserve
    FROM l
)
SELECT *, CAST(payment + recovery AS DECIMAL(20,4)) AS pay,
       CAST(reserve + recovery_reserve AS DECIMAL(20,4)) AS est,
       CAST(payment + recovery + reserve + recovery_reserve AS DECIMAL(20,4)) AS inc
FROM s
