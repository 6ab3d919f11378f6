WITH live AS (
    SELECT claim_number, count(*) AS versions
    FROM (SELECT DISTINCT * FROM claim_hist
          WHERE retired_flag = 0 AND claim_state <> 'Draft'
            AND scd_start < TIMESTAMP '2026-07-01' AND scd_end >= TIMESTAMP '2026-07-01')
    GROUP BY claim_number
),
marked AS (
    SELECT t.book, t.amount,
           CASE WHEN NOT coalesce(status_id = 1 AND status_code = 'submitted', false) THEN 'status'
                WHEN t.line_of_business = 'Legal Protection' THEN 'excluded_line'
                WHEN c.cal_date IS NULL THEN 'no_date'
                WHEN c.cal_date >= DATE '2026-07-01' THEN 'open_period'
                WHEN l.versions IS NULL THEN 'no_claim'
                WHEN l.versions > 1 THEN 'doubled'
                WHEN t.amount IS NULL OR coalesce(cost_type, '') NOT IN ('Payment', 'Reserve', 'Recovery', 'RecoveryReserve')
                    THEN 'no_value'
                ELSE 'included' END AS outcome
    FROM claim_txn t
    LEFT JOIN cal_day c ON c.date_id = t.transaction_date_id
    LEFT JOIN live l ON l.claim_number = CASE WHEN t.book = 'motor' AND length(t.claim_number) < 9
                                              THEN lpad(t.claim_number, 9, '0') ELSE t.claim_number END
)
SELECT book, outcome, count(*) AS lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 4)) AS amount
FROM marked GROUP BY book, outcome
