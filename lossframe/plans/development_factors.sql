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
      AND tc.cal_year <= 2025
),
ly AS (SELECT DISTINCT book, loss_year FROM lines WHERE loss_year < 2025),
pairs AS (SELECT book, loss_year AS i, unnest(generate_series(1, 2025 - loss_year)) AS k FROM ly),
ck AS (
    SELECT p.book, p.i, p.k,
           sum(CASE WHEN l.txn_year <= p.i + p.k - 1 THEN l.signed ELSE 0 END) AS c_k,
           sum(CASE WHEN l.txn_year <= p.i + p.k THEN l.signed ELSE 0 END) AS c_next
    FROM pairs p JOIN lines l ON l.book = p.book AND l.loss_year = p.i
    GROUP BY p.book, p.i, p.k
)
SELECT book, CAST(k AS INTEGER) AS dev_year,
       CASE WHEN sum(c_k) <> 0 THEN CAST(sum(c_next) AS DOUBLE) / CAST(sum(c_k) AS DOUBLE) END AS factor,
       CAST(count(*) AS INTEGER) AS loss_years
FROM ck GROUP BY book, k
