WITH lines AS (
    SELECT repeat('0', greatest(9 - length(claim_number), 0)) || claim_number AS claim_key,
           loss_date_id, transaction_date_id,
           CASE WHEN cost_type = 'Payment' THEN coalesce(amount, 0) ELSE 0 END AS p,
           CASE WHEN cost_type = 'Reserve' THEN coalesce(amount, 0) ELSE 0 END AS r,
           CASE WHEN cost_type = 'RecoveryReserve' THEN -coalesce(amount, 0) ELSE 0 END AS v,
           CASE WHEN cost_type = 'Recovery'
                     AND line_category_code IN ('salvage_Ins', 'subrog_Ins', 'excesscoll_Ins', 'othercoll_Ins')
                THEN coalesce(amount, 0)
                WHEN cost_type = 'Recovery' THEN -coalesce(amount, 0) ELSE 0 END AS c
    FROM claim_txn WHERE book = 'motor'
),
daily AS (
    SELECT claim_key, loss_date_id, transaction_date_id,
           sum(p) AS sp, sum(c) AS sc, sum(r) AS sr, sum(v) AS sv,
           min(r) AS min_r, min(v) AS min_v,
           max(CASE WHEN r <> 0 OR v <> 0 THEN 1 ELSE 0 END) AS any_res
    FROM lines GROUP BY claim_key, loss_date_id, transaction_date_id
),
cum AS (
    SELECT *,
      sum(sp) OVER w AS cp, sum(sc) OVER w AS cc, sum(sr) OVER w AS cr, sum(sv) OVER w AS cv,
      row_number() OVER w AS rn
    FROM daily
    WINDOW w AS (PARTITION BY claim_key, loss_date_id ORDER BY transaction_date_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
rnd AS (
    SELECT *, round(cp, 2) AS rp, round(cc, 2) AS rc, round(cr, 2) AS rr, round(cv, 2) AS rv
    FROM cum
),
thr AS (
    SELECT date_id, round(CAST(50000 * pow(1.07, cal_year - 1999) AS DECIMAL(38,10)), 4) AS t FROM cal_day
),
lay AS (
    SELECT rnd.*, t, rp + rc + rr + rv AS inc,
           round(CASE WHEN rp + rc + rr + rv > t THEN t ELSE rp + rc + rr + rv END, 2) AS ci,
           round(CASE WHEN rp + rc + rr + rv > t THEN rp + rc + rr + rv - t ELSE 0 END, 2) AS xi,
           round(CASE WHEN rr > t THEN t ELSE rr END, 2) AS cr, round(CASE WHEN rr > t THEN rr - t ELSE 0 END, 2) AS xr,
           round(CASE WHEN rv > t THEN t ELSE rv END, 2) AS cv, round(CASE WHEN rv > t THEN rv - t ELSE 0 END, 2) AS xv
    FROM rnd LEFT JOIN thr ON thr.date_id = rnd.loss_date_id
),
lg AS (
    SELECT *, lag(ci) OVER w AS pci, lag(cr) OVER w AS pcr, lag(cv) OVER w AS pcv,
              lag(xi) OVER w AS pxi, lag(xr) OVER w AS pxr, lag(xv) OVER w AS pxv,
              min(xi) OVER (PARTITION BY claim_key, loss_date_id ORDER BY transaction_date_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_xi
    FROM lay WINDOW w AS (PARTITION BY claim_key, loss_date_id ORDER BY transaction_date_id)
)
SELECT claim_key, loss_date_id, transaction_date_id,
       CAST(CASE WHEN pci IS NULL THEN (CASE WHEN ci <> 0 THEN 1 ELSE 0 END)
                 WHEN ci <> 0 AND pci = 0 THEN 1 WHEN ci = 0 AND pci <> 0 THEN -1 ELSE 0 END AS INTEGER) AS cap_incn,
       CAST((CASE WHEN ci <> 0 AND cr = 0 AND cv = 0 THEN 1 ELSE 0 END)
            - (CASE WHEN pci IS NULL THEN 0 WHEN pci <> 0 AND pcr = 0 AND pcv = 0 THEN 1 ELSE 0 END) AS INTEGER) AS cap_sacn,
       CAST(CASE WHEN pci IS NULL AND ci = 0 AND cr = 0 AND cv = 0 AND any_res = 1 THEN 1
                 WHEN pci IS NOT NULL AND ci = 0 AND pci <> 0 AND cr = 0 AND cv = 0 THEN 1
                 WHEN pci IS NOT NULL AND ci <> 0 AND pci = 0 AND pcr = 0 AND pcv = 0 THEN -1 ELSE 0 END AS INTEGER) AS cap_sann,
       CAST(CASE WHEN pxi IS NULL THEN (CASE WHEN xi <> 0 THEN 1 ELSE 0 END)
                 WHEN xi <> 0 AND pxi = 0 THEN 1 WHEN xi = 0 AND pxi <> 0 THEN -1 ELSE 0 END AS INTEGER) AS xs_incn,
       CAST((CASE WHEN xi <> 0 AND xr = 0 AND xv = 0 THEN 1 ELSE 0 END)
            - (CASE WHEN pxi IS NULL THEN 0 WHEN pxi <> 0 AND pxr = 0 AND pxv = 0 THEN 1 ELSE 0 END) AS INTEGER) AS xs_sacn,
       CAST(CASE WHEN pxi IS NULL AND xi = 0 AND xr = 0 AND xv = 0 AND any_res = 1 AND min_xi > 0 THEN 1
                 WHEN pxi IS NOT NULL AND xi = 0 AND pxi <> 0 AND xr = 0 AND xv = 0 THEN 1
                 WHEN pxi IS NOT NULL AND xi <> 0 AND pxi = 0 AND pxr = 0 AND pxv = 0 THEN -1 ELSE 0 END AS INTEGER) AS xs_sann
FROM lg
