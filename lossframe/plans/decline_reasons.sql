SELECT DISTINCT q.quote_reference, q.policy_number, q.rule_group_id, p.postcode,
       CASE q.transaction_type_id WHEN 2 THEN 'New Business' WHEN 3 THEN 'Renewal' WHEN 4 THEN 'Policy Change' END AS transaction_type_code,
       q.cover_type AS cover_type_code, q.effective_from_id AS transaction_effective_from_id,
       q.contract_start_date_id, q.accepted_date_id AS contract_accepted_date_id, g.rule_code,
       c.channel_code, c.sub_channel_code, g.rule_description,
       q.created_date_id AS transaction_created_date_id, q.created_time AS transaction_created_time
FROM quote_fact q
JOIN uw_rule_group g ON g.rule_group_id = q.rule_group_id
LEFT JOIN risk_property p ON p.property_id = q.quote_property_id
LEFT JOIN channel c ON c.channel_id = q.originating_channel_id
