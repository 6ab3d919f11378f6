WITH q AS (
    SELECT c.channel_code, c.sub_channel_code,
           CAST(date_trunc('month', CASE WHEN created_date_id BETWEEN 10000101 AND 99991231
                THEN CAST(try_strptime(CAST(created_date_id AS VARCHAR), '%Y%m%d') AS DATE) END) AS DATE) AS month,
           quote_reference, rule_group_id, accepts_policy_number
    FROM quote_fact f LEFT JOIN channel c ON c.channel_id = f.originating_channel_id
)
SELECT channel_code, sub_channel_code, month, count(DISTINCT quote_reference) AS quotes,
       count(DISTINCT CASE WHEN rule_group_id IS NOT NULL THEN quote_reference END) AS declined,
       count(DISTINCT CASE WHEN accepts_policy_number IS NOT NULL THEN quote_reference END) AS converted,
       count(DISTINCT CASE WHEN accepts_policy_number IS NOT NULL THEN quote_reference END) / count(DISTINCT quote_reference) AS conversion_rate
FROM q GROUP BY ALL
