WITH lines AS (
    SELECT t.*, tc.cal_date AS transaction_date
    FROM claim_txn t JOIN cal_day tc ON tc.date_id = t.transaction_date_id
    WHERE t.book = 'property' AND t.status_id = 1 AND t.status_code = 'submitted'
      AND coalesce(t.line_of_business, '') <> 'Legal Protection' AND tc.cal_date < DATE '2026-07-01'
),
ch AS (SELECT DISTINCT * FROM claim_hist WHERE retired_flag = 0 AND claim_state IS NOT NULL AND claim_state <> 'Draft' AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00'),
ex AS (SELECT * FROM exposure_hist WHERE retired_flag = 0 AND exposure_state IS NOT NULL AND exposure_state <> 'Draft' AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00'),
ev AS (SELECT * FROM event_list WHERE processed_ts = (SELECT max(processed_ts) FROM event_list) AND event_flag = 'Y'),
classified AS (
    SELECT l.claim_number, ch.business_code AS cob, ch.policy_source_system, ch.policy_effective_date,
           ch.policy_inception_date, ch.policy_expiration_date,
           CAST(date_trunc('month', ch.policy_effective_date) AS DATE) AS policy_start_month,
           lc.cal_date AS loss_date,
           CAST(date_trunc('month', lc.cal_date) AS DATE) AS row_date,
           CAST((year(l.transaction_date) - year(lc.cal_date)) * 12 + month(l.transaction_date) - month(lc.cal_date) + 1 AS INTEGER) AS dev_period,
           CAST(round(CAST(50000 * pow(1.07, lc.cal_year - 1999) AS DECIMAL(38,10)), 4) AS DECIMAL(20,4)) AS threshold,
           b.brand_code AS brand, l.source_system AS claim_system, l.transaction_date, ex.coverage_sub_type,
           CASE WHEN ch.loss_cause_description = 'Liability' THEN 'GL'
                WHEN ch.loss_cause_description = 'Personal Accident/Assault' THEN 'PA'
                WHEN upper(ex.coverage_sub_type) LIKE '%FINANCIAL LOSS%' THEN 'PecL' ELSE 'CP' END AS class,
           CASE WHEN ch.loss_cause_description = 'Liability' THEN 'GLIA'
                WHEN ch.loss_cause_description = 'Personal Accident/Assault' THEN 'PACC'
                WHEN ch.loss_cause_description IN ('Fire', 'Lightning', 'Explosion') THEN 'FIRE'
                WHEN ch.loss_cause_description IN ('Escape of Water', 'Escape of Oil', 'Accidental Discharge of Sprinklers', 'Leakage Beverage', 'Leakage Fuel', 'Loss of Oil or Metered Water') THEN 'ESCW'
                WHEN ch.loss_cause_description IN ('Flood', 'Storm') THEN 'WTHR' ELSE 'SMLP' END AS grp,
           CASE WHEN ch.sub_loss_cause_description IN ('Defective Workmanship - Disease', 'Disease',
                     'Employers Liability - Industrial Disease', 'Public Liability - Disease', 'Industrial Disease')
                THEN 1 ELSE 0 END AS latent,
           CASE WHEN ch.loss_cause_description IN ('Escape of Water', 'Escape of Oil', 'Accidental Discharge of Sprinklers', 'Leakage Beverage', 'Leakage Fuel', 'Loss of Oil or Metered Water') THEN 'EOW'
                WHEN ch.loss_cause_description = 'Flood' THEN 'FLOOD'
                WHEN ch.loss_cause_description = 'Storm' THEN 'STORM' END AS event_peril,
           CASE WHEN ch.business_code IN ('700', '730') THEN 'SB03'
                WHEN ch.business_code IN ('701', '731', '740') THEN 'SB04'
                WHEN ch.business_code IN ('190', '400', '414', '535') THEN 'SB02' ELSE 'XXXXX' END AS sub_brand,
           CASE WHEN l.cost_type = 'Payment' THEN l.amount ELSE 0 END AS p,
           CASE WHEN l.cost_type = 'Recovery' AND upper(l.line_category_code) IN ('SALVAGE_INS', 'SUBROG_INS', 'EXCESSCOLL_INS', 'OTHERCOLL_INS') THEN l.amount
                WHEN l.cost_type = 'Recovery' THEN -l.amount ELSE 0 END AS c,
           CASE WHEN l.cost_type = 'Reserve' THEN l.amount ELSE 0 END AS r,
           CASE WHEN l.cost_type = 'RecoveryReserve' THEN -l.amount ELSE 0 END AS v
    FROM lines l JOIN ch ON ch.claim_number = l.claim_number
    LEFT JOIN exposure_hist eo ON eo.exposure_hist_id = l.exposure_hist_id
    LEFT JOIN ex ON ex.claim_number = l.claim_number AND ex.exposure_order = eo.exposure_order
    LEFT JOIN brand b ON b.brand_id = l.brand_id
    LEFT JOIN cal_day lc ON lc.date_id = l.loss_date_id
),
perils AS (
    SELECT c.*,
           CASE WHEN latent = 1 THEN 'Latents'
                WHEN grp = 'GLIA' AND coverage_sub_type = 'Employers Liability Commercial - Bodily Injury' THEN 'ELOT'
                WHEN grp = 'GLIA' AND coverage_sub_type IN ('Public Liability - Bodily Injury', 'Products Liability - Bodily Injury') THEN 'PLIN'
                WHEN grp = 'GLIA' THEN 'PLPR'
                WHEN grp = 'ESCW' AND ev.event_name IS NOT NULL THEN 'EWEVH'
                WHEN grp = 'ESCW' THEN 'EWATH'
                WHEN grp = 'WTHR' AND ev.event_name IS NOT NULL THEN 'FLEVH'
                WHEN grp = 'WTHR' THEN 'FLATH'
                ELSE grp END AS peril
    FROM classified c LEFT JOIN ev ON ev.peril = c.event_peril AND c.loss_date BETWEEN ev.start_date AND ev.end_date
),
days AS (
    SELECT claim_number, cob, sub_brand, policy_source_system, row_date, dev_period, threshold, brand, claim_system, transaction_date, peril, class, policy_effective_date, policy_inception_date, policy_expiration_date, policy_start_month,
           sum(p + c) AS pay, sum(r + v) AS est, sum(p + c + r + v) AS inc, sum(p) AS gp, sum(c) AS rec,
           sum(r) AS gr, sum(v) AS rr
    FROM perils GROUP BY ALL
),
running AS (
    SELECT *, coalesce(sum(pay) OVER (PARTITION BY claim_number, peril, class ORDER BY transaction_date ASC NULLS FIRST, cob ASC NULLS FIRST, sub_brand ASC NULLS FIRST, policy_source_system ASC NULLS FIRST, row_date ASC NULLS FIRST, dev_period ASC NULLS FIRST, threshold ASC NULLS FIRST, brand ASC NULLS FIRST, claim_system ASC NULLS FIRST, policy_effective_date ASC NULLS FIRST, policy_inception_date ASC NULLS FIRST, policy_expiration_date ASC NULLS FIRST, policy_start_month ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS c_pay, coalesce(sum(inc) OVER (PARTITION BY claim_number, peril, class ORDER BY transaction_date ASC NULLS FIRST, cob ASC NULLS FIRST, sub_brand ASC NULLS FIRST, policy_source_system ASC NULLS FIRST, row_date ASC NULLS FIRST, dev_period ASC NULLS FIRST, threshold ASC NULLS FIRST, brand ASC NULLS FIRST, claim_system ASC NULLS FIRST, policy_effective_date ASC NULLS FIRST, policy_inception_date ASC NULLS FIRST, policy_expiration_date ASC NULLS FIRST, policy_start_month ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS c_inc,
           coalesce(sum(gr) OVER (PARTITION BY claim_number, peril, class ORDER BY transaction_date ASC NULLS FIRST, cob ASC NULLS FIRST, sub_brand ASC NULLS FIRST, policy_source_system ASC NULLS FIRST, row_date ASC NULLS FIRST, dev_period ASC NULLS FIRST, threshold ASC NULLS FIRST, brand ASC NULLS FIRST, claim_system ASC NULLS FIRST, policy_effective_date ASC NULLS FIRST, policy_inception_date ASC NULLS FIRST, policy_expiration_date ASC NULLS FIRST, policy_start_month ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS c_gr, coalesce(sum(rr) OVER (PARTITION BY claim_number, peril, class ORDER BY transaction_date ASC NULLS FIRST, cob ASC NULLS FIRST, sub_brand ASC NULLS FIRST, policy_source_system ASC NULLS FIRST, row_date ASC NULLS FIRST, dev_period ASC NULLS FIRST, threshold ASC NULLS FIRST, brand ASC NULLS FIRST, claim_system ASC NULLS FIRST, policy_effective_date ASC NULLS FIRST, policy_inception_date ASC NULLS FIRST, policy_expiration_date ASC NULLS FIRST, policy_start_month ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS c_rr,
           coalesce(sum(gp) OVER (PARTITION BY claim_number, peril, class ORDER BY transaction_date ASC NULLS FIRST, cob ASC NULLS FIRST, sub_brand ASC NULLS FIRST, policy_source_system ASC NULLS FIRST, row_date ASC NULLS FIRST, dev_period ASC NULLS FIRST, threshold ASC NULLS FIRST, brand ASC NULLS FIRST, claim_system ASC NULLS FIRST, policy_effective_date ASC NULLS FIRST, policy_inception_date ASC NULLS FIRST, policy_expiration_date ASC NULLS FIRST, policy_start_month ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS c_gp, coalesce(sum(rec) OVER (PARTITION BY claim_number, peril, class ORDER BY transaction_date ASC NULLS FIRST, cob ASC NULLS FIRST, sub_brand ASC NULLS FIRST, policy_source_system ASC NULLS FIRST, row_date ASC NULLS FIRST, dev_period ASC NULLS FIRST, threshold ASC NULLS FIRST, brand ASC NULLS FIRST, claim_system ASC NULLS FIRST, policy_effective_date ASC NULLS FIRST, policy_inception_date ASC NULLS FIRST, policy_expiration_date ASC NULLS FIRST, policy_start_month ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS c_rec
    FROM days
),
layered AS (
    SELECT *, abs(c_gp) + abs(c_rec) + abs(c_gr) + abs(c_rr) AS g,
           CASE WHEN abs(c_gp) + abs(c_rec) + abs(c_gr) + abs(c_rr) > threshold THEN threshold
                ELSE abs(c_gp) + abs(c_rec) + abs(c_gr) + abs(c_rr) END AS g_cap,
           CASE WHEN c_pay > threshold THEN threshold ELSE c_pay END AS cp_cap,
           CASE WHEN c_pay > threshold THEN c_pay - threshold ELSE 0 END AS cp_xs,
           CASE WHEN c_inc > threshold THEN threshold ELSE c_inc END AS ci_cap,
           CASE WHEN c_inc > threshold THEN c_inc - threshold ELSE 0 END AS ci_xs
    FROM running
),
lagged AS (
    SELECT *, lag(g) OVER (PARTITION BY claim_number, peril, class ORDER BY transaction_date ASC NULLS FIRST, cob ASC NULLS FIRST, sub_brand ASC NULLS FIRST, policy_source_system ASC NULLS FIRST, row_date ASC NULLS FIRST, dev_period ASC NULLS FIRST, threshold ASC NULLS FIRST, brand ASC NULLS FIRST, claim_system ASC NULLS FIRST, policy_effective_date ASC NULLS FIRST, policy_inception_date ASC NULLS FIRST, policy_expiration_date ASC NULLS FIRST, policy_start_month ASC NULLS FIRST) AS p_g, lag(g_cap) OVER (PARTITION BY claim_number, peril, class ORDER BY transaction_date ASC NULLS FIRST, cob ASC NULLS FIRST, sub_brand ASC NULLS FIRST, policy_source_system ASC NULLS FIRST, row_date ASC NULLS FIRST, dev_period ASC NULLS FIRST, threshold ASC NULLS FIRST, brand ASC NULLS FIRST, claim_system ASC NULLS FIRST, policy_effective_date ASC NULLS FIRST, policy_inception_date ASC NULLS FIRST, policy_expiration_date ASC NULLS FIRST, policy_start_month ASC NULLS FIRST) AS p_g_cap, lag(cp_cap) OVER (PARTITION BY claim_number, peril, class ORDER BY transaction_date ASC NULLS FIRST, cob ASC NULLS FIRST, sub_brand ASC NULLS FIRST, policy_source_system ASC NULLS FIRST, row_date ASC NULLS FIRST, dev_period ASC NULLS FIRST, threshold ASC NULLS FIRST, brand ASC NULLS FIRST, claim_system ASC NULLS FIRST, policy_effective_date ASC NULLS FIRST, policy_inception_date ASC NULLS FIRST, policy_expiration_date ASC NULLS FIRST, policy_start_month ASC NULLS FIRST) AS p_cp_cap, lag(cp_xs) OVER (PARTITION BY claim_number, peril, class ORDER BY transaction_date ASC NULLS FIRST, cob ASC NULLS FIRST, sub_brand ASC NULLS FIRST, policy_source_system ASC NULLS FIRST, row_date ASC NULLS FIRST, dev_period ASC NULLS FIRST, threshold ASC NULLS FIRST, brand ASC NULLS FIRST, claim_system ASC NULLS FIRST, policy_effective_date ASC NULLS FIRST, policy_inception_date ASC NULLS FIRST, policy_expiration_date ASC NULLS FIRST, policy_start_month ASC NULLS FIRST) AS p_cp_xs, lag(ci_cap) OVER (PARTITION BY claim_number, peril, class ORDER BY transaction_date ASC NULLS FIRST, cob ASC NULLS FIRST, sub_brand ASC NULLS FIRST, policy_source_system ASC NULLS FIRST, row_date ASC NULLS FIRST, dev_period ASC NULLS FIRST, threshold ASC NULLS FIRST, brand ASC NULLS FIRST, claim_system ASC NULLS FIRST, policy_effective_date ASC NULLS FIRST, policy_inception_date ASC NULLS FIRST, policy_expiration_date ASC NULLS FIRST, policy_start_month ASC NULLS FIRST) AS p_ci_cap, lag(ci_xs) OVER (PARTITION BY claim_number, peril, class ORDER BY transaction_date ASC NULLS FIRST, cob ASC NULLS FIRST, sub_brand ASC NULLS FIRST, policy_source_system ASC NULLS FIRST, row_date ASC NULLS FIRST, dev_period ASC NULLS FIRST, threshold ASC NULLS FIRST, brand ASC NULLS FIRST, claim_system ASC NULLS FIRST, policy_effective_date ASC NULLS FIRST, policy_inception_date ASC NULLS FIRST, policy_expiration_date ASC NULLS FIRST, policy_start_month ASC NULLS FIRST) AS p_ci_xs
    FROM layered
),
measures AS (
    SELECT brand, cob, sub_brand, claim_system, policy_source_system, class, row_date, policy_start_month, dev_period,

           CASE WHEN peril = 'ACDMtot' THEN pay ELSE 0 END AS acdmtot_pay,
           CASE WHEN peril = 'EWATH' THEN pay ELSE 0 END AS ewath_pay,
           CASE WHEN peril = 'EWEVH' THEN pay ELSE 0 END AS ewevh_pay,
           CASE WHEN peril = 'FLATH' THEN pay ELSE 0 END AS flath_pay,
           CASE WHEN peril = 'FLEVH' THEN pay ELSE 0 END AS flevh_pay,
           CASE WHEN peril = 'Latents' THEN pay ELSE 0 END AS latents_pay,
           CASE WHEN peril = 'LIABtot' THEN pay ELSE 0 END AS liabtot_pay,
           CASE WHEN peril = 'SMLP' THEN pay ELSE 0 END AS othrtot_pay,
           CASE WHEN peril = 'PACC' THEN pay ELSE 0 END AS pa_pay,
           CASE WHEN peril = 'STATH' THEN pay ELSE 0 END AS stath_pay,
           CASE WHEN peril = 'STEVH' THEN pay ELSE 0 END AS stevh_pay,
           CASE WHEN peril = 'SUBStot' THEN pay ELSE 0 END AS substot_pay,
           CASE WHEN peril = 'THFTtot' THEN pay ELSE 0 END AS thfttot_pay,
           CASE WHEN peril = 'ACDMtot' THEN est ELSE 0 END AS acdmtot_est,
           CASE WHEN peril = 'EWATH' THEN est ELSE 0 END AS ewath_est,
           CASE WHEN peril = 'EWEVH' THEN est ELSE 0 END AS ewevh_est,
           CASE WHEN peril = 'FLATH' THEN est ELSE 0 END AS flath_est,
           CASE WHEN peril = 'FLEVH' THEN est ELSE 0 END AS flevh_est,
           CASE WHEN peril = 'Latents' THEN est ELSE 0 END AS latents_est,
           CASE WHEN peril = 'LIABtot' THEN est ELSE 0 END AS liabtot_est,
           CASE WHEN peril = 'SMLP' THEN est ELSE 0 END AS othrtot_est,
           CASE WHEN peril = 'PACC' THEN est ELSE 0 END AS pa_est,
           CASE WHEN peril = 'STATH' THEN est ELSE 0 END AS stath_est,
           CASE WHEN peril = 'STEVH' THEN est ELSE 0 END AS stevh_est,
           CASE WHEN peril = 'SUBStot' THEN est ELSE 0 END AS substot_est,
           CASE WHEN peril = 'THFTtot' THEN est ELSE 0 END AS thfttot_est,
           CASE WHEN peril = 'ACDMtot' THEN inc ELSE 0 END AS acdmtot_inc,
           CASE WHEN peril = 'EWATH' THEN inc ELSE 0 END AS ewath_inc,
           CASE WHEN peril = 'EWEVH' THEN inc ELSE 0 END AS ewevh_inc,
           CASE WHEN peril = 'FLATH' THEN inc ELSE 0 END AS flath_inc,
           CASE WHEN peril = 'FLEVH' THEN inc ELSE 0 END AS flevh_inc,
           CASE WHEN peril = 'Latents' THEN inc ELSE 0 END AS latents_inc,
           CASE WHEN peril = 'LIABtot' THEN inc ELSE 0 END AS liabtot_inc,
           CASE WHEN peril = 'SMLP' THEN inc ELSE 0 END AS othrtot_inc,
           CASE WHEN peril = 'PACC' THEN inc ELSE 0 END AS pa_inc,
           CASE WHEN peril = 'STATH' THEN inc ELSE 0 END AS stath_inc,
           CASE WHEN peril = 'STEVH' THEN inc ELSE 0 END AS stevh_inc,
           CASE WHEN peril = 'SUBStot' THEN inc ELSE 0 END AS substot_inc,
           CASE WHEN peril = 'THFTtot' THEN inc ELSE 0 END AS thfttot_inc,
           CASE WHEN peril = 'ACDMtot' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS acdmtot_incn,
           CASE WHEN peril = 'EWATH' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS ewath_incn,
           CASE WHEN peril = 'EWEVH' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS ewevh_incn,
           CASE WHEN peril = 'FLATH' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS flath_incn,
           CASE WHEN peril = 'FLEVH' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS flevh_incn,
           CASE WHEN peril = 'Latents' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS latents_incn,
           CASE WHEN peril = 'LIABtot' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS liabtot_incn,
           CASE WHEN peril = 'SMLP' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS othrtot_incn,
           CASE WHEN peril = 'PACC' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS pa_incn,
           CASE WHEN peril = 'STATH' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS stath_incn,
           CASE WHEN peril = 'STEVH' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS stevh_incn,
           CASE WHEN peril = 'SUBStot' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS substot_incn,
           CASE WHEN peril = 'THFTtot' THEN CASE WHEN p_g IS NULL THEN (CASE WHEN g <> 0 THEN 1 ELSE 0 END) WHEN g <> 0 AND p_g = 0 THEN 1 WHEN g = 0 AND p_g <> 0 THEN -1 ELSE 0 END ELSE 0 END AS thfttot_incn,
           CASE WHEN peril = 'ELOT' THEN coalesce(cp_cap, 0) - coalesce(p_cp_cap, 0) ELSE 0 END AS elotcap_cappay,
           CASE WHEN peril = 'FIRE' THEN coalesce(cp_cap, 0) - coalesce(p_cp_cap, 0) ELSE 0 END AS ficptot_cappay,
           CASE WHEN peril = 'PLIN' THEN coalesce(cp_cap, 0) - coalesce(p_cp_cap, 0) ELSE 0 END AS plincap_cappay,
           CASE WHEN peril = 'PLPR' THEN coalesce(cp_cap, 0) - coalesce(p_cp_cap, 0) ELSE 0 END AS plprcap_cappay,
           CASE WHEN peril = 'ELOT' THEN coalesce(ci_cap, 0) - coalesce(p_ci_cap, 0) ELSE 0 END AS elotcap_capinc,
           CASE WHEN peril = 'FIRE' THEN coalesce(ci_cap, 0) - coalesce(p_ci_cap, 0) ELSE 0 END AS ficptot_capinc,
           CASE WHEN peril = 'PLIN' THEN coalesce(ci_cap, 0) - coalesce(p_ci_cap, 0) ELSE 0 END AS plincap_capinc,
           CASE WHEN peril = 'PLPR' THEN coalesce(ci_cap, 0) - coalesce(p_ci_cap, 0) ELSE 0 END AS plprcap_capinc,
           CASE WHEN peril = 'ELOT' THEN CASE WHEN p_g_cap IS NULL THEN (CASE WHEN g_cap <> 0 THEN 1 ELSE 0 END) WHEN g_cap <> 0 AND p_g_cap = 0 THEN 1 WHEN g_cap = 0 AND p_g_cap <> 0 THEN -1 ELSE 0 END ELSE 0 END AS elotcap_capincn,
           CASE WHEN peril = 'FIRE' THEN CASE WHEN p_g_cap IS NULL THEN (CASE WHEN g_cap <> 0 THEN 1 ELSE 0 END) WHEN g_cap <> 0 AND p_g_cap = 0 THEN 1 WHEN g_cap = 0 AND p_g_cap <> 0 THEN -1 ELSE 0 END ELSE 0 END AS ficptot_capincn,
           CASE WHEN peril = 'PLIN' THEN CASE WHEN p_g_cap IS NULL THEN (CASE WHEN g_cap <> 0 THEN 1 ELSE 0 END) WHEN g_cap <> 0 AND p_g_cap = 0 THEN 1 WHEN g_cap = 0 AND p_g_cap <> 0 THEN -1 ELSE 0 END ELSE 0 END AS plincap_capincn,
           CASE WHEN peril = 'PLPR' THEN CASE WHEN p_g_cap IS NULL THEN (CASE WHEN g_cap <> 0 THEN 1 ELSE 0 END) WHEN g_cap <> 0 AND p_g_cap = 0 THEN 1 WHEN g_cap = 0 AND p_g_cap <> 0 THEN -1 ELSE 0 END ELSE 0 END AS plprcap_capincn,
           CASE WHEN peril = 'ELOT' THEN coalesce(cp_xs, 0) - coalesce(p_cp_xs, 0) ELSE 0 END AS elotex_xspay,
           CASE WHEN peril = 'FIRE' THEN coalesce(cp_xs, 0) - coalesce(p_cp_xs, 0) ELSE 0 END AS fiextot_xspay,
           CASE WHEN peril = 'PLIN' THEN coalesce(cp_xs, 0) - coalesce(p_cp_xs, 0) ELSE 0 END AS plinex_xspay,
           CASE WHEN peril = 'PLPR' THEN coalesce(cp_xs, 0) - coalesce(p_cp_xs, 0) ELSE 0 END AS plprex_xspay,
           CASE WHEN peril = 'ELOT' THEN coalesce(ci_xs, 0) - coalesce(p_ci_xs, 0) ELSE 0 END AS elotex_xsinc,
           CASE WHEN peril = 'FIRE' THEN coalesce(ci_xs, 0) - coalesce(p_ci_xs, 0) ELSE 0 END AS fiextot_xsinc,
           CASE WHEN peril = 'PLIN' THEN coalesce(ci_xs, 0) - coalesce(p_ci_xs, 0) ELSE 0 END AS plinex_xsinc,
           CASE WHEN peril = 'PLPR' THEN coalesce(ci_xs, 0) - coalesce(p_ci_xs, 0) ELSE 0 END AS plprex_xsinc,
           CASE WHEN peril = 'ELOT' THEN CASE WHEN p_ci_xs IS NULL THEN (CASE WHEN ci_xs <> 0 THEN 1 ELSE 0 END) WHEN ci_xs <> 0 AND p_ci_xs = 0 THEN 1 WHEN ci_xs = 0 AND p_ci_xs <> 0 THEN -1 ELSE 0 END ELSE 0 END AS elotex_xsincn,
           CASE WHEN peril = 'FIRE' THEN CASE WHEN p_ci_xs IS NULL THEN (CASE WHEN ci_xs <> 0 THEN 1 ELSE 0 END) WHEN ci_xs <> 0 AND p_ci_xs = 0 THEN 1 WHEN ci_xs = 0 AND p_ci_xs <> 0 THEN -1 ELSE 0 END ELSE 0 END AS fiextot_xsincn,
           CASE WHEN peril = 'PLIN' THEN CASE WHEN p_ci_xs IS NULL THEN (CASE WHEN ci_xs <> 0 THEN 1 ELSE 0 END) WHEN ci_xs <> 0 AND p_ci_xs = 0 THEN 1 WHEN ci_xs = 0 AND p_ci_xs <> 0 THEN -1 ELSE 0 END ELSE 0 END AS plinex_xsincn,
           CASE WHEN peril = 'PLPR' THEN CASE WHEN p_ci_xs IS NULL THEN (CASE WHEN ci_xs <> 0 THEN 1 ELSE 0 END) WHEN ci_xs <> 0 AND p_ci_xs = 0 THEN 1 WHEN ci_xs = 0 AND p_ci_xs <> 0 THEN -1 ELSE 0 END ELSE 0 END AS plprex_xsincn
    FROM lagged
)
SELECT 'UW1' AS uw, substring(brand, 1, 20) AS brand, substring(cob, 1, 20) AS cob,
       substring(sub_brand, 1, 20) AS sub_brand, substring(claim_system, 1, 20) AS system,
       substring(policy_source_system, 1, 20) AS policy_system, substring(class, 1, 20) AS class,
       row_date AS rowdate, policy_start_month, CAST(dev_period AS SMALLINT) AS devperiod,

       CAST(sum(acdmtot_pay) AS DECIMAL(20,2)) AS acdmtot_pay,
       CAST(sum(ewath_pay) AS DECIMAL(20,2)) AS ewath_pay,
       CAST(sum(ewevh_pay) AS DECIMAL(20,2)) AS ewevh_pay,
       CAST(sum(flath_pay) AS DECIMAL(20,2)) AS flath_pay,
       CAST(sum(flevh_pay) AS DECIMAL(20,2)) AS flevh_pay,
       CAST(sum(latents_pay) AS DECIMAL(20,2)) AS latents_pay,
       CAST(sum(liabtot_pay) AS DECIMAL(20,2)) AS liabtot_pay,
       CAST(sum(othrtot_pay) AS DECIMAL(20,2)) AS othrtot_pay,
       CAST(sum(pa_pay) AS DECIMAL(20,2)) AS pa_pay,
       CAST(sum(stath_pay) AS DECIMAL(20,2)) AS stath_pay,
       CAST(sum(stevh_pay) AS DECIMAL(20,2)) AS stevh_pay,
       CAST(sum(substot_pay) AS DECIMAL(20,2)) AS substot_pay,
       CAST(sum(thfttot_pay) AS DECIMAL(20,2)) AS thfttot_pay,
       CAST(sum(acdmtot_est) AS DECIMAL(20,2)) AS acdmtot_est,
       CAST(sum(ewath_est) AS DECIMAL(20,2)) AS ewath_est,
       CAST(sum(ewevh_est) AS DECIMAL(20,2)) AS ewevh_est,
       CAST(sum(flath_est) AS DECIMAL(20,2)) AS flath_est,
       CAST(sum(flevh_est) AS DECIMAL(20,2)) AS flevh_est,
       CAST(sum(latents_est) AS DECIMAL(20,2)) AS latents_est,
       CAST(sum(liabtot_est) AS DECIMAL(20,2)) AS liabtot_est,
       CAST(sum(othrtot_est) AS DECIMAL(20,2)) AS othrtot_est,
       CAST(sum(pa_est) AS DECIMAL(20,2)) AS pa_est,
       CAST(sum(stath_est) AS DECIMAL(20,2)) AS stath_est,
       CAST(sum(stevh_est) AS DECIMAL(20,2)) AS stevh_est,
       CAST(sum(substot_est) AS DECIMAL(20,2)) AS substot_est,
       CAST(sum(thfttot_est) AS DECIMAL(20,2)) AS thfttot_est,
       CAST(sum(acdmtot_inc) AS DECIMAL(20,2)) AS acdmtot_inc,
       CAST(sum(ewath_inc) AS DECIMAL(20,2)) AS ewath_inc,
       CAST(sum(ewevh_inc) AS DECIMAL(20,2)) AS ewevh_inc,
       CAST(sum(flath_inc) AS DECIMAL(20,2)) AS flath_inc,
       CAST(sum(flevh_inc) AS DECIMAL(20,2)) AS flevh_inc,
       CAST(sum(latents_inc) AS DECIMAL(20,2)) AS latents_inc,
       CAST(sum(liabtot_inc) AS DECIMAL(20,2)) AS liabtot_inc,
       CAST(sum(othrtot_inc) AS DECIMAL(20,2)) AS othrtot_inc,
       CAST(sum(pa_inc) AS DECIMAL(20,2)) AS pa_inc,
       CAST(sum(stath_inc) AS DECIMAL(20,2)) AS stath_inc,
       CAST(sum(stevh_inc) AS DECIMAL(20,2)) AS stevh_inc,
       CAST(sum(substot_inc) AS DECIMAL(20,2)) AS substot_inc,
       CAST(sum(thfttot_inc) AS DECIMAL(20,2)) AS thfttot_inc,
       CAST(sum(acdmtot_incn) AS INTEGER) AS acdmtot_incn,
       CAST(sum(ewath_incn) AS INTEGER) AS ewath_incn,
       CAST(sum(ewevh_incn) AS INTEGER) AS ewevh_incn,
       CAST(sum(flath_incn) AS INTEGER) AS flath_incn,
       CAST(sum(flevh_incn) AS INTEGER) AS flevh_incn,
       CAST(sum(latents_incn) AS INTEGER) AS latents_incn,
       CAST(sum(liabtot_incn) AS INTEGER) AS liabtot_incn,
       CAST(sum(othrtot_incn) AS INTEGER) AS othrtot_incn,
       CAST(sum(pa_incn) AS INTEGER) AS pa_incn,
       CAST(sum(stath_incn) AS INTEGER) AS stath_incn,
       CAST(sum(stevh_incn) AS INTEGER) AS stevh_incn,
       CAST(sum(substot_incn) AS INTEGER) AS substot_incn,
       CAST(sum(thfttot_incn) AS INTEGER) AS thfttot_incn,
       CAST(sum(elotcap_cappay) AS DECIMAL(20,2)) AS elotcap_cappay,
       CAST(sum(ficptot_cappay) AS DECIMAL(20,2)) AS ficptot_cappay,
       CAST(sum(plincap_cappay) AS DECIMAL(20,2)) AS plincap_cappay,
       CAST(sum(plprcap_cappay) AS DECIMAL(20,2)) AS plprcap_cappay,
       CAST(sum(elotcap_capinc) AS DECIMAL(20,2)) AS elotcap_capinc,
       CAST(sum(ficptot_capinc) AS DECIMAL(20,2)) AS ficptot_capinc,
       CAST(sum(plincap_capinc) AS DECIMAL(20,2)) AS plincap_capinc,
       CAST(sum(plprcap_capinc) AS DECIMAL(20,2)) AS plprcap_capinc,
       CAST(sum(elotcap_capincn) AS INTEGER) AS elotcap_capincn,
       CAST(sum(ficptot_capincn) AS INTEGER) AS ficptot_capincn,
       CAST(sum(plincap_capincn) AS INTEGER) AS plincap_capincn,
       CAST(sum(plprcap_capincn) AS INTEGER) AS plprcap_capincn,
       CAST(sum(elotex_xspay) AS DECIMAL(20,2)) AS elotex_xspay,
       CAST(sum(fiextot_xspay) AS DECIMAL(20,2)) AS fiextot_xspay,
       CAST(sum(plinex_xspay) AS DECIMAL(20,2)) AS plinex_xspay,
       CAST(sum(plprex_xspay) AS DECIMAL(20,2)) AS plprex_xspay,
       CAST(sum(elotex_xsinc) AS DECIMAL(20,2)) AS elotex_xsinc,
       CAST(sum(fiextot_xsinc) AS DECIMAL(20,2)) AS fiextot_xsinc,
       CAST(sum(plinex_xsinc) AS DECIMAL(20,2)) AS plinex_xsinc,
       CAST(sum(plprex_xsinc) AS DECIMAL(20,2)) AS plprex_xsinc,
       CAST(sum(elotex_xsincn) AS INTEGER) AS elotex_xsincn,
       CAST(sum(fiextot_xsincn) AS INTEGER) AS fiextot_xsincn,
       CAST(sum(plinex_xsincn) AS INTEGER) AS plinex_xsincn,
       CAST(sum(plprex_xsincn) AS INTEGER) AS plprex_xsincn
FROM measures
GROUP BY brand, cob, sub_brand, claim_system, policy_source_system, class, row_date, policy_start_month, dev_period
