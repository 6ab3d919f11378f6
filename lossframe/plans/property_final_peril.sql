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
    SELECT l.txn_id, l.claim_number, lc.cal_date AS loss_date, l.transaction_date, ex.coverage_sub_type,
           CASE WHEN ch.loss_cause_description = 'Liability' THEN 'GLIA'
                WHEN ch.loss_cause_description = 'Personal Accident/Assault' THEN 'PACC'
                WHEN ch.loss_cause_description IN ('Fire', 'Lightning', 'Explosion') THEN 'FIRE'
                WHEN ch.loss_cause_description IN ('Escape of Water', 'Escape of Oil', 'Accidental Discharge of Sprinklers',
                     'Leakage Beverage', 'Leakage Fuel', 'Loss of Oil or Metered Water') THEN 'ESCW'
                WHEN ch.loss_cause_description IN ('Flood', 'Storm') THEN 'WTHR' ELSE 'SMLP' END AS peril_grouping,
           CASE WHEN ch.sub_loss_cause_description IN ('Defective Workmanship - Disease', 'Disease',
                     'Employers Liability - Industrial Disease', 'Public Liability - Disease', 'Industrial Disease')
                THEN 1 ELSE 0 END AS latents_flag,
           CASE WHEN ch.loss_cause_description IN ('Escape of Water', 'Escape of Oil', 'Accidental Discharge of Sprinklers',
                     'Leakage Beverage', 'Leakage Fuel', 'Loss of Oil or Metered Water') THEN 'EOW'
                WHEN ch.loss_cause_description = 'Flood' THEN 'FLOOD'
                WHEN ch.loss_cause_description = 'Storm' THEN 'STORM' END AS event_peril
    FROM l JOIN ch ON ch.claim_number = l.claim_number
    LEFT JOIN exposure_hist eo ON eo.exposure_hist_id = l.exposure_hist_id
    LEFT JOIN ex ON ex.claim_number = l.claim_number AND ex.exposure_order = eo.exposure_order
    LEFT JOIN cal_day lc ON lc.date_id = l.loss_date_id
),
e AS (
    SELECT j.*, ev.event_name, CASE WHEN ev.event_name IS NOT NULL THEN 1 ELSE 0 END AS large_event_flag
    FROM j LEFT JOIN ev ON ev.peril = j.event_peril AND j.loss_date BETWEEN ev.start_date AND ev.end_date
)
SELECT txn_id, claim_number, loss_date, transaction_date, peril_grouping, latents_flag, coverage_sub_type,
       event_name, large_event_flag,
       CASE WHEN latents_flag = 1 THEN 'Latents'
            WHEN peril_grouping = 'GLIA' AND coverage_sub_type = 'Employers Liability Commercial - Bodily Injury' THEN 'ELOT'
            WHEN peril_grouping = 'GLIA' AND coverage_sub_type IN ('Public Liability - Bodily Injury', 'Products Liability - Bodily Injury') THEN 'PLIN'
            WHEN peril_grouping = 'GLIA' THEN 'PLPR'
            WHEN peril_grouping = 'ESCW' AND large_event_flag = 1 THEN 'EWEVH'
            WHEN peril_grouping = 'ESCW' THEN 'EWATH'
            WHEN peril_grouping = 'WTHR' AND large_event_flag = 1 THEN 'FLEVH'
            WHEN peril_grouping = 'WTHR' THEN 'FLATH'
            ELSE peril_grouping END AS peril
FROM e
