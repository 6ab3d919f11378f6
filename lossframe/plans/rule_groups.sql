WITH s AS (
    SELECT rule_group_id, list_sort(list_distinct(list(rule_code))) AS rule_set
    FROM uw_rule_group GROUP BY rule_group_id
)
SELECT rule_group_id, rule_set, CAST(len(rule_set) AS INTEGER) AS set_size,
       min(rule_group_id) OVER (PARTITION BY rule_set) AS canonical_group_id
FROM s
