SELECT q.policy_number, q.accepts_policy_number, q.transaction_type_id AS policy_transaction_type_id, p.ownership,
       q.claim_free_year_buildings, q.claim_free_year_contents, p.property_type, p.property_sub_type,
       p.wall_type AS exterior_wall_type, p.flat_roof, p.listed_building, p.roof_type, q.employment_status,
       p.built_year AS property_built_year, q.claims_history_count, q.voluntary_excess_amount,
       q.compulsory_excess_amount, q.policy_excess_amount, q.subsidence_excess_amount,
       q.escape_of_water_excess_amount, q.policyholder_age, q.coverage_product_id AS accepts_coverage_product_id,
       q.preferred_payment_schedule_id, q.accepts_payment_schedule_id, q.contract_renewal_flag,
       q.flood_ceded_flag, q.auto_renewal_intent_flag, p.flat_roof AS flat_roof_2, q.credit_risk_group,
       q.credit_score, q.point_of_quote_score
FROM quote_fact q
JOIN channel c ON c.channel_id = q.originating_channel_id AND c.channel_code = 'Price Comparison Website'
JOIN risk_property p ON p.property_id = q.quote_property_id AND p.postcode IS NOT NULL
WHERE q.transaction_type_id = 2 AND q.effective_from_id >= 20240619 AND q.accepts_policy_number IS NOT NULL
