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
),
cells AS (SELECT DISTINCT book, loss_year FROM lines WHERE loss_year <= 2026),
grid AS (SELECT book, loss_year, unnest(generate_series(1, 2026 - loss_year + 1)) AS dev_year FROM cells)
SELECT g.book, CAST(g.loss_year AS INTEGER) AS loss_year, CAST(g.dev_year AS INTEGER) AS dev_year,
       CAST(coalesce(sum(CASE WHEN l.is_pay = 1 THEN l.signed ELSE 0 END), 0) AS DECIMAL(20,2)) AS cum_paid,
       CAST(coalesce(sum(l.signed), 0) AS DECIMAL(20,2)) AS cum_inc
FROM grid g LEFT JOIN lines l
  ON l.book = g.book AND l.loss_year = g.loss_year AND l.txn_year <= g.loss_year + g.dev_year - 1
GROUP BY g.book, g.loss_year, g.dev_year
