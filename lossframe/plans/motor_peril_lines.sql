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
    SELECT l.txn_id, l.claim_key, l.loss_cause_desc, l.transaction_date, l.loss_date_id,
           ex.loss_party_type, ex.exposure_type
    FROM l JOIN ch ON ch.claim_number = l.claim_key
    LEFT JOIN exposure_hist eo ON eo.exposure_hist_id = l.exposure_hist_id
    LEFT JOIN ex ON ex.claim_number = l.claim_key AND ex.exposure_order = eo.exposure_order
)
SELECT j.txn_id, j.claim_key,
       CASE WHEN loss_party_type IN ('Third Party liability', 'Third-party liability')
                 AND exposure_type IN ('Bodily Injury', 'Medical Expenses') THEN 'BI'
            WHEN loss_party_type IN ('Third Party liability', 'Third-party liability') THEN 'TP'
            WHEN loss_cause_desc = 'Accident - Glass/Windscreen Damage' THEN 'Windscreen'
            WHEN loss_cause_desc IN ('Fire - Fire damage to vehicle', 'Theft - Stolen vehicle',
                                     'Theft - Theft of Keys Only', 'Theft - Theft from Vehicle') THEN 'Theft'
            ELSE 'AD' END AS peril,
       lc.cal_date AS loss_date,
       CAST(date_trunc('month', lc.cal_date) AS DATE) AS row_date,
       CAST((year(j.transaction_date) - year(lc.cal_date)) * 12 + month(j.transaction_date) - month(lc.cal_date) + 1 AS INTEGER) AS dev_period
FROM j LEFT JOIN cal_day lc ON lc.date_id = j.loss_date_id
