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
    SELECT rnd.*,
      round(CASE WHEN rp + rc > t THEN t ELSE rp + rc END, 2) AS cpay,
      round(CASE WHEN rp + rc > t THEN rp + rc - t ELSE 0 END, 2) AS xpay,
      round(CASE WHEN rr + rv > t THEN t ELSE rr + rv END, 2) AS cest,
      round(CASE WHEN rr + rv > t THEN rr + rv - t ELSE 0 END, 2) AS xest,
      round(CASE WHEN rp + rc + rr + rv > t THEN t ELSE rp + rc + rr + rv END, 2) AS cinc,
      round(CASE WHEN rp + rc + rr + rv > t THEN rp + rc + rr + rv - t ELSE 0 END, 2) AS xinc
    FROM rnd LEFT JOIN thr ON thr.date_id = rnd.loss_date_id
)
SELECT claim_key, loss_date_id, transaction_date_id,
       CAST(cpay - coalesce(lag(cpay) OVER w, 0) AS DECIMAL(20,2)) AS cap_pay_mov,
       CAST(xpay - coalesce(lag(xpay) OVER w, 0) AS DECIMAL(20,2)) AS xs_pay_mov,
       CAST(cest - coalesce(lag(cest) OVER w, 0) AS DECIMAL(20,2)) AS cap_est_mov,
       CAST(xest - coalesce(lag(xest) OVER w, 0) AS DECIMAL(20,2)) AS xs_est_mov,
       CAST(cinc - coalesce(lag(cinc) OVER w, 0) AS DECIMAL(20,2)) AS cap_inc_mov,
       CAST(xinc - coalesce(lag(xinc) OVER w, 0) AS DECIMAL(20,2)) AS xs_inc_mov
FROM lay
WINDOW w AS (PARTITION BY claim_key, loss_date_id ORDER BY transaction_date_id)
