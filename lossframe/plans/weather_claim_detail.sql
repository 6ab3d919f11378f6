WITH l AS (
    SELECT t.*, tc.cal_date AS transaction_date
    FROM claim_txn t JOIN cal_day tc ON tc.date_id = t.transaction_date_id
    WHERE t.book = 'property' AND t.status_id = 1 AND t.status_code = 'submitted'
      AND coalesce(t.line_of_business, '') <> 'Legal Protection' AND tc.cal_date < DATE '2026-07-01'
),
ch AS (SELECT DISTINCT * FROM claim_hist WHERE retired_flag = 0 AND claim_state IS NOT NULL AND claim_state <> 'Draft'
      AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00'),
ex AS (SELECT * FROM exposure_hist WHERE retired_flag = 0 AND exposure_state IS NOT NULL AND exposure_state <> 'Draft'
      AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00'),
ev AS (SELECT * FROM event_list WHERE processed_ts = (SELECT max(processed_ts) FROM event_list) AND event_flag = 'Y'),
j AS (
    SELECT l.claim_number, ch.policy_number, ch.business_code AS cob, ch.loss_cause_description,
           ch.reported_date AS notification_date, ch.claim_state, ex.exposure_state, ex.exposure_type,
           ex.loss_party_type, ex.exposure_order, lc.cal_date AS loss_date,
           CAST(date_trunc('month', lc.cal_date) AS DATE) AS row_date,
           CAST((year(l.transaction_date) - year(lc.cal_date)) * 12 + month(l.transaction_date) - month(lc.cal_date) + 1 AS INTEGER) AS dev_period,
           CASE WHEN l.cost_type = 'Payment' THEN l.amount ELSE 0 END AS p,
           CASE WHEN l.cost_type = 'Reserve' THEN l.amount ELSE 0 END AS r,
           CASE WHEN l.cost_type = 'Recovery' AND upper(l.line_category_code) IN ('SALVAGE_INS', 'SUBROG_INS', 'EXCESSCOLL_INS', 'OTHERCOLL_INS') THEN l.amount
                WHEN l.cost_type = 'Recovery' THEN -l.amount ELSE 0 END AS c,
           CASE WHEN l.cost_type = 'RecoveryReserve' THEN -l.amount ELSE 0 END AS v
    FROM l JOIN ch ON ch.claim_number = l.claim_number
    LEFT JOIN exposure_hist eo ON eo.exposure_hist_id = l.exposure_hist_id
    LEFT JOIN ex ON ex.claim_number = l.claim_number AND ex.exposure_order = eo.exposure_order
    LEFT JOIN cal_day lc ON lc.date_id = l.loss_date_id
    LEFT JOIN ev ON ev.peril = upper(ch.loss_cause_description) AND lc.cal_date BETWEEN ev.start_date AND ev.end_date
    WHERE ch.loss_cause_description IN ('Flood', 'Storm')
)
SELECT claim_number, policy_number, cob, loss_cause_description, notification_date, claim_state,
       exposure_state, exposure_type, loss_party_type, exposure_order, loss_date, row_date, dev_period,
       CAST(sum(p) AS DECIMAL(20,2)) AS tot_paid, CAST(sum(r) AS DECIMAL(20,2)) AS tot_reserve,
       CAST(sum(c) AS DECIMAL(20,2)) AS tot_re_paid, CAST(sum(v) AS DECIMAL(20,2)) AS tot_re_reserve
FROM j
GROUP BY ALL
