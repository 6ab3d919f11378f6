WITH events AS (
    SELECT peril, event_name, start_date, end_date FROM event_list
    WHERE event_flag = 'Y' AND processed_ts = (SELECT max(processed_ts) FROM event_list)
),
causes(cause, peril) AS (
    VALUES ('Flood', 'FLOOD'), ('Storm', 'STORM'), ('Escape of Water', 'EOW'), ('Escape of Oil', 'EOW'),
           ('Accidental Discharge of Sprinklers', 'EOW'), ('Leakage Beverage', 'EOW'),
           ('Leakage Fuel', 'EOW'), ('Loss of Oil or Metered Water', 'EOW')
),
lines AS (
    SELECT t.claim_number, t.cost_type, t.amount, l.cal_date AS loss_date
    FROM claim_txn t
    JOIN cal_day x ON x.date_id = t.transaction_date_id
    JOIN cal_day l ON l.date_id = t.loss_date_id
    WHERE book = 'property' AND status_id = 1 AND status_code = 'submitted'
      AND coalesce(line_of_business, '') <> 'Legal Protection' AND x.cal_date < DATE '2026-07-01'
)
SELECT e.peril, e.event_name, e.start_date, e.end_date, count(DISTINCT n.claim_number) AS claims,
       CAST(coalesce(sum(amount) FILTER (WHERE cost_type = 'Payment'), 0) AS DECIMAL(20, 4)) AS paid,
       CAST(coalesce(sum(amount) FILTER (WHERE cost_type = 'Reserve'), 0) AS DECIMAL(20, 4)) AS outstanding,
       CAST(coalesce(sum(amount) FILTER (WHERE cost_type IN ('Payment', 'Reserve')), 0) AS DECIMAL(20, 4)) AS incurred
FROM events e
LEFT JOIN lines n ON n.loss_date BETWEEN e.start_date AND e.end_date
    AND EXISTS (SELECT 1 FROM claim_hist h JOIN causes c ON c.cause = h.loss_cause_description
                WHERE h.claim_number = n.claim_number AND c.peril = e.peril AND h.retired_flag = 0
                  AND h.claim_state <> 'Draft' AND h.scd_start < TIMESTAMP '2026-07-01'
                  AND h.scd_end >= TIMESTAMP '2026-07-01')
GROUP BY 1, 2, 3, 4
