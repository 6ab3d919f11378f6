WITH lines AS (
    SELECT book, repeat('0', greatest(0, 9 - length(claim_number))) || claim_number AS claim, cal_date AS day, cost_type,
           coalesce(amount, 0) * CASE
               WHEN cost_type IN ('Payment', 'Reserve') THEN 1
               WHEN cost_type = 'RecoveryReserve' THEN -1
               WHEN cost_type = 'Recovery' AND line_category_code IN ('salvage_Ins', 'subrog_Ins', 'excesscoll_Ins', 'othercoll_Ins') THEN 1
               WHEN cost_type = 'Recovery' THEN -1
               ELSE 0 END AS signed
    FROM claim_txn JOIN cal_day ON date_id = transaction_date_id
    WHERE status_id = 1 AND status_code = 'submitted' AND coalesce(line_of_business, '') <> 'Legal Protection'
      AND cal_date < DATE '2026-07-01'
),
claims AS (
    SELECT book, claim, min(day) AS start, sum(signed) AS cost FROM lines GROUP BY book, claim
    HAVING coalesce(sum(signed) FILTER (WHERE cost_type = 'Reserve'), 0) = 0
       AND coalesce(sum(signed) FILTER (WHERE cost_type = 'RecoveryReserve'), 0) = 0
),
estimates AS (
    SELECT c.book, c.claim, c.start, c.cost, age, sum(signed) AS estimate
    FROM claims c CROSS JOIN (VALUES (0), (3), (6), (12), (24)) a(age)
    JOIN lines l ON l.book = c.book AND l.claim IS NOT DISTINCT FROM c.claim AND l.day <= c.start + to_months(age)
    WHERE c.start + to_months(age) < DATE '2026-07-01'
    GROUP BY ALL
)
SELECT book, CAST(year(start) AS INT) AS start_year, age AS age_months, count(*) AS claims,
       CAST(sum(estimate) AS DECIMAL(20, 4)) AS estimate, CAST(sum(cost) AS DECIMAL(20, 4)) AS cost,
       CAST(sum(abs(estimate - cost)) AS DECIMAL(20, 4)) AS error,
       CAST(sum(estimate) AS DOUBLE) / nullif(CAST(sum(cost) AS DOUBLE), 0) AS ratio
FROM estimates GROUP BY ALL
