WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY quote_reference ORDER BY created_time DESC) AS rn,
           count(DISTINCT created_time) OVER (PARTITION BY quote_reference) AS n
    FROM quote_fact
)
SELECT quote_reference, created_time, accepts_policy_number, rule_group_id, premium_before_tax,
       CAST(n AS INTEGER) AS extractions
FROM r WHERE rn = 1
