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
xs AS (
    SELECT rnd.*, t, CAST(round(CASE WHEN rp + rc + rr + rv > t THEN rp + rc + rr + rv - t ELSE 0 END, 2) AS DECIMAL(20,2)) AS excess
    FROM rnd LEFT JOIN thr ON thr.date_id = rnd.loss_date_id
),
flags AS (
    SELECT xs.*, CASE WHEN excess > 0 AND coalesce(max(excess) OVER (PARTITION BY claim_key, loss_date_id
              ORDER BY transaction_date_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) <= 0
            THEN 1 ELSE 0 END AS excess_flag,
           row_number() OVER (PARTITION BY claim_key, loss_date_id ORDER BY transaction_date_id DESC) AS from_last
    FROM xs
),
firsts AS (
    SELECT claim_key, loss_date_id, min(transaction_date_id) AS first_breach_date_id
    FROM flags WHERE excess_flag = 1 GROUP BY claim_key, loss_date_id
)
SELECT f.claim_key, f.loss_date_id, f.first_breach_date_id, l.transaction_date_id AS last_transaction_date_id,
       l.t AS threshold, CAST(rp + rc + rr + rv AS DECIMAL(20,2)) AS incurred, l.excess AS current_excess
FROM firsts f JOIN flags l ON l.claim_key = f.claim_key AND l.loss_date_id IS NOT DISTINCT FROM f.loss_date_id AND l.from_last = 1
