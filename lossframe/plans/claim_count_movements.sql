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
st AS (
    SELECT *, CASE WHEN abs(rp) + abs(rc) + abs(rr) + abs(rv) <> 0 THEN 1 ELSE 0 END AS nz
    FROM rnd
)
SELECT claim_key, loss_date_id, transaction_date_id,
       CASE WHEN rn = 1 THEN 1 ELSE 0 END AS finn,
       CAST(CASE WHEN rn = 1 THEN nz
                 WHEN nz = 1 AND lag(nz) OVER w = 0 THEN 1
                 WHEN nz = 0 AND lag(nz) OVER w = 1 THEN -1
                 ELSE 0 END AS INTEGER) AS incn
FROM st
WINDOW w AS (PARTITION BY claim_key, loss_date_id ORDER BY transaction_date_id)
