WITH rows_seen AS (
    SELECT DISTINCT r.policy_number, r.policy_sequence, r.transaction_type, r.brand_id,
           s.cal_date AS term_start, e.cal_date AS term_end
    FROM insured_risk r
    JOIN cal_day s ON s.date_id = r.contract_start_date_id
    JOIN cal_day e ON e.date_id = r.contract_end_date_id
),
terms AS (
    SELECT policy_number, term_start, term_end, max(policy_sequence) AS last_sequence
    FROM rows_seen WHERE term_end < DATE '2026-07-15' GROUP BY ALL
),
outcomes AS (
    SELECT t.term_end, b.brand_code,
           CASE WHEN l.transaction_type = 'Cancellation' THEN 'cancelled'
                WHEN EXISTS (SELECT 1 FROM rows_seen n
                             WHERE n.policy_number = t.policy_number AND n.transaction_type = 'Renewal'
                               AND n.term_start > t.term_end AND n.term_start <= t.term_end + 30) THEN 'renewed'
                ELSE 'lapsed' END AS outcome
    FROM terms t
    JOIN rows_seen l ON l.policy_number = t.policy_number AND l.term_start = t.term_start
                    AND l.term_end = t.term_end AND l.policy_sequence = t.last_sequence
    LEFT JOIN brand b ON b.brand_id = l.brand_id
)
SELECT CAST(date_trunc('month', term_end) AS DATE) AS month, brand_code, count(*) AS terms,
       count(*) FILTER (WHERE outcome = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE outcome = 'renewed') AS renewed,
       count(*) FILTER (WHERE outcome = 'lapsed') AS lapsed,
       CAST(count(*) FILTER (WHERE outcome = 'renewed') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE outcome <> 'cancelled'), 0) AS retention
FROM outcomes GROUP BY 1, 2
