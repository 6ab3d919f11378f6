WITH ch AS (SELECT DISTINCT * FROM claim_hist WHERE book = 'property' AND retired_flag = 0 AND claim_state IS NOT NULL AND claim_state <> 'Draft'
      AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00'),
ex AS (SELECT * FROM exposure_hist WHERE retired_flag = 0 AND exposure_state IS NOT NULL AND exposure_state <> 'Draft'
      AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00')
SELECT ch.claim_number, ex.exposure_order, ch.claim_state, ex.exposure_state,
       CASE WHEN ch.loss_cause_description = 'Liability' THEN 'GL'
            WHEN ch.loss_cause_description = 'Personal Accident/Assault' THEN 'PA'
            WHEN upper(ex.coverage_sub_type) LIKE '%FINANCIAL LOSS%' THEN 'PecL'
            ELSE 'CP' END AS class,
       CASE WHEN ch.loss_cause_description = 'Liability' THEN 'GLIA'
            WHEN ch.loss_cause_description = 'Personal Accident/Assault' THEN 'PACC'
            WHEN ch.loss_cause_description IN ('Fire', 'Lightning', 'Explosion') THEN 'FIRE'
            WHEN ch.loss_cause_description IN ('Escape of Water', 'Escape of Oil', 'Accidental Discharge of Sprinklers',
                 'Leakage Beverage', 'Leakage Fuel', 'Loss of Oil or Metered Water') THEN 'ESCW'
            WHEN ch.loss_cause_description IN ('Flood', 'Storm') THEN 'WTHR'
            ELSE 'SMLP' END AS peril_grouping,
       CASE WHEN ch.sub_loss_cause_description IN ('Defective Workmanship - Disease', 'Disease',
                 'Employers Liability - Industrial Disease', 'Public Liability - Disease', 'Industrial Disease')
            THEN 1 ELSE 0 END AS latents_flag
FROM ch JOIN ex ON ex.claim_number = ch.claim_number
