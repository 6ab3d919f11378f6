SELECT p.policy_number, p.property_id, rp.postcode, rp.property_type, rp.bedrooms, rp.bathrooms, rp.built_year
FROM (SELECT DISTINCT policy_number, property_id FROM insured_risk WHERE property_id IS NOT NULL) p
JOIN risk_property rp ON rp.property_id = p.property_id
