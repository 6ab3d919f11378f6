WITH losses AS (
    SELECT DISTINCT t.claim_number, t.loss_date_id, c.cal_date AS loss_date
    FROM claim_txn t JOIN cal_day c ON c.date_id = t.loss_date_id WHERE t.book = 'property'
),
causes AS (SELECT DISTINCT claim_number, loss_cause_description FROM claim_hist WHERE retired_flag = 0 AND claim_state IS NOT NULL AND claim_state <> 'Draft'
      AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00'),
pairs AS (
    SELECT l.*, c.loss_cause_description,
           CASE WHEN c.loss_cause_description IN ('Escape of Water', 'Escape of Oil', 'Accidental Discharge of Sprinklers',
                     'Leakage Beverage', 'Leakage Fuel', 'Loss of Oil or Metered Water') THEN 'EOW'
                WHEN c.loss_cause_description = 'Flood' THEN 'FLOOD'
                WHEN c.loss_cause_description = 'Storm' THEN 'STORM' END AS event_peril
    FROM losses l JOIN causes c ON c.claim_number = l.claim_number
),
ev AS (SELECT * FROM event_list WHERE processed_ts = (SELECT max(processed_ts) FROM event_list) AND event_flag = 'Y')
SELECT p.claim_number, p.loss_date_id, p.loss_cause_description, p.event_peril, ev.event_name,
       CASE WHEN ev.event_name IS NOT NULL THEN 1 ELSE 0 END AS large_event_flag
FROM pairs p LEFT JOIN ev ON ev.peril = p.event_peril AND p.loss_date BETWEEN ev.start_date AND ev.end_date
