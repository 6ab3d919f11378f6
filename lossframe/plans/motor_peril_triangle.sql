WITH l AS (
    SELECT t.*, tc.cal_date AS transaction_date,
           repeat('0', greatest(9 - length(t.claim_number), 0)) || t.claim_number AS claim_key
    FROM claim_txn t JOIN cal_day tc ON tc.date_id = t.transaction_date_id
    WHERE t.book = 'motor' AND t.status_id = 1 AND t.status_code = 'submitted'
      AND coalesce(t.line_of_business, '') <> 'Legal Protection' AND tc.cal_date < DATE '2026-07-01'
),
ch AS (SELECT DISTINCT * FROM claim_hist WHERE retired_flag = 0 AND claim_state IS NOT NULL AND claim_state <> 'Draft'
      AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00'),
ex AS (SELECT * FROM exposure_hist WHERE retired_flag = 0 AND exposure_state IS NOT NULL AND exposure_state <> 'Draft'
      AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00'),
j AS (
    SELECT CASE WHEN ex.loss_party_type IN ('Third Party liability', 'Third-party liability')
                     AND ex.exposure_type IN ('Bodily Injury', 'Medical Expenses') THEN 'BI'
                WHEN ex.loss_party_type IN ('Third Party liability', 'Third-party liability') THEN 'TP'
                WHEN l.loss_cause_desc = 'Accident - Glass/Windscreen Damage' THEN 'Windscreen'
                WHEN l.loss_cause_desc IN ('Fire - Fire damage to vehicle', 'Theft - Stolen vehicle',
                                           'Theft - Theft of Keys Only', 'Theft - Theft from Vehicle') THEN 'Theft'
                ELSE 'AD' END AS peril,
           b.brand_code AS brand,
           CAST(date_trunc('month', lc.cal_date) AS DATE) AS row_date,
           CAST(date_trunc('month', ch.policy_effective_date) AS DATE) AS policy_start_month,
           CAST((year(l.transaction_date) - year(lc.cal_date)) * 12 + month(l.transaction_date) - month(lc.cal_date) + 1 AS INTEGER) AS dev_period,
           CASE WHEN l.cost_type = 'Payment' THEN l.amount ELSE 0 END
           + CASE WHEN l.cost_type = 'Recovery' AND l.line_category_code IN ('salvage_Ins', 'subrog_Ins', 'excesscoll_Ins', 'othercoll_Ins') THEN l.amount
                  WHEN l.cost_type = 'Recovery' THEN -l.amount ELSE 0 END AS pay,
           CASE WHEN l.cost_type = 'Reserve' THEN l.amount ELSE 0 END
           + CASE WHEN l.cost_type = 'RecoveryReserve' THEN -l.amount ELSE 0 END AS est
    FROM l JOIN ch ON ch.claim_number = l.claim_key
    LEFT JOIN exposure_hist eo ON eo.exposure_hist_id = l.exposure_hist_id
    LEFT JOIN ex ON ex.claim_number = l.claim_key AND ex.exposure_order = eo.exposure_order
    LEFT JOIN brand b ON b.brand_id = l.brand_id
    LEFT JOIN cal_day lc ON lc.date_id = l.loss_date_id
)
SELECT peril, brand, row_date, policy_start_month, dev_period,
       CAST(sum(pay) AS DECIMAL(20,2)) AS pay_mov, CAST(sum(est) AS DECIMAL(20,2)) AS est_mov,
       CAST(sum(pay + est) AS DECIMAL(20,2)) AS inc_mov
FROM j GROUP BY ALL
