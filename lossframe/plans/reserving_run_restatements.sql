WITH runs AS (
    SELECT CAST(d AS DATE) AS load_date
    FROM generate_series(TIMESTAMP '2016-01-15', TIMESTAMP '2026-07-15', INTERVAL 1 MONTH) g(d)
),
firsts AS (
    SELECT * FROM claim_txn WHERE loaded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at) = 1
),
lines AS (
    SELECT t.book, t.loaded_at, x.cal_date AS transaction_date,
           CAST(date_trunc('month', l.cal_date) AS DATE) AS row_date,
           CAST(date_diff('month', date_trunc('month', l.cal_date), date_trunc('month', x.cal_date)) + 1 AS INTEGER) AS dev_period,
           CASE WHEN cost_type IN ('Payment', 'Reserve') THEN coalesce(amount, 0)
                WHEN cost_type = 'RecoveryReserve' THEN -coalesce(amount, 0)
                WHEN cost_type = 'Recovery' AND line_category_code IN ('salvage_Ins', 'subrog_Ins', 'excesscoll_Ins', 'othercoll_Ins') THEN coalesce(amount, 0)
                WHEN cost_type = 'Recovery' THEN -coalesce(amount, 0)
                ELSE 0 END AS signed
    FROM firsts t
    JOIN cal_day x ON x.date_id = t.transaction_date_id
    JOIN cal_day l ON l.date_id = t.loss_date_id
    WHERE status_id = 1 AND status_code = 'submitted' AND coalesce(line_of_business, '') <> 'Legal Protection'
),
triangles AS (
    SELECT r.load_date, book, row_date, dev_period, CAST(sum(signed) AS DECIMAL(20, 4)) AS inc_mov
    FROM runs r JOIN lines ON loaded_at < CAST(r.load_date AS TIMESTAMP) AND transaction_date < date_trunc('month', r.load_date)
    GROUP BY ALL
)
SELECT n.load_date, n.book, n.row_date, n.dev_period, p.inc_mov AS previous_inc_mov, n.inc_mov
FROM triangles n
LEFT JOIN triangles p ON p.load_date = CAST(n.load_date - INTERVAL 1 MONTH AS DATE) AND p.book = n.book
                     AND p.row_date = n.row_date AND p.dev_period = n.dev_period
WHERE p.inc_mov IS NULL OR p.inc_mov <> n.inc_mov
