WITH f AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at) AS rn FROM claim_txn),
l AS (
    SELECT f.book, CAST(date_trunc('month', lc.cal_date) AS DATE) AS row_date,
           CAST((year(tc.cal_date) - year(lc.cal_date)) * 12 + month(tc.cal_date) - month(lc.cal_date) + 1 AS INTEGER) AS dev_period,
           (CASE WHEN cost_type IN ('Payment') THEN coalesce(amount, 0)
                WHEN cost_type = 'Recovery' AND line_category_code IN ('salvage_Ins', 'subrog_Ins', 'excesscoll_Ins', 'othercoll_Ins') THEN coalesce(amount, 0)
                WHEN cost_type = 'Recovery' THEN -coalesce(amount, 0) ELSE 0 END) + (CASE WHEN cost_type = 'Reserve' THEN coalesce(amount, 0)
                WHEN cost_type = 'RecoveryReserve' THEN -coalesce(amount, 0) ELSE 0 END) AS v, CAST(f.loaded_at AS DATE) AS load_date
    FROM f JOIN cal_day lc ON lc.date_id = f.loss_date_id
    LEFT JOIN cal_day tc ON tc.date_id = f.transaction_date_id
    WHERE f.rn = 1 AND f.status_id = 1 AND f.status_code = 'submitted'
      AND coalesce(f.line_of_business, '') <> 'Legal Protection'
)
SELECT book, row_date, dev_period, CAST(sum(v) AS DECIMAL(20,4)) AS inc_mov, count(*) AS lines,
       max(load_date) AS last_load
FROM l GROUP BY book, row_date, dev_period
