WITH q AS (
    SELECT DISTINCT ON (quote_reference, created_time) q.*, p.bedrooms, p.bathrooms, p.property_type,
           p.self_contained, p.roof_type, p.wall_type
    FROM quote_fact q LEFT JOIN risk_property p ON p.property_id = q.quote_property_id
),
hits AS (
    SELECT quote_reference, created_time, 'UW0003' AS rule_code FROM q WHERE bedrooms >= 7
    UNION ALL SELECT quote_reference, created_time, 'UW0004' FROM q WHERE bedrooms >= 6
    UNION ALL SELECT quote_reference, created_time, 'UW0006' FROM q WHERE bathrooms >= 6
    UNION ALL SELECT quote_reference, created_time, 'UW0011' FROM q WHERE upper(trim(subsidence)) = 'Y' AND upper(trim(cover_type)) <> 'CONTENTS'
    UNION ALL SELECT quote_reference, created_time, 'UW0014' FROM q WHERE upper(trim(property_type)) = 'FLAT' AND upper(trim(self_contained)) = 'N'
    UNION ALL SELECT quote_reference, created_time, 'UW0018' FROM q WHERE upper(trim(roof_type)) IN ('THATCH', 'FELT', 'METAL')
    UNION ALL SELECT quote_reference, created_time, 'UW0022' FROM q WHERE upper(trim(repair_state)) <> 'GOOD'
    UNION ALL SELECT quote_reference, created_time, 'UW0023' FROM q WHERE upper(trim(repair_state)) = 'UNDERGOING BUILDING WORK'
    UNION ALL SELECT quote_reference, created_time, 'UW0036' FROM q WHERE upper(trim(wall_type)) IN ('FLINT', 'TIMBER', 'COB', 'WATTLE AND DAUB', 'PREFABRICATED - COMBUSTIBLE', 'PREFABRICATED - NON COMBUSTIBLE', 'ASBESTOS')
    UNION ALL SELECT quote_reference, created_time, 'UW0041' FROM q WHERE adults >= 6
    UNION ALL SELECT quote_reference, created_time, 'UW0042' FROM q WHERE adults + children > 10
    UNION ALL SELECT quote_reference, created_time, 'UW0051' FROM q WHERE upper(trim(business_use)) = 'Y'
    UNION ALL SELECT quote_reference, created_time, 'UW0057' FROM q WHERE upper(trim(unspent_convictions)) = 'Y'
    UNION ALL SELECT quote_reference, created_time, 'UW0083' FROM q WHERE upper(trim(permanent_home)) = 'N'
    UNION ALL SELECT quote_reference, created_time, 'UW0085' FROM q WHERE unoccupied_days > 30
    UNION ALL SELECT quote_reference, created_time, 'UW0090' FROM q WHERE upper(trim(prior_cancelled)) = 'Y'
    UNION ALL SELECT quote_reference, created_time, 'UW0097' FROM q WHERE contents_sum_insured <> 25000 AND max_bicycle_value > 5000
    UNION ALL SELECT quote_reference, created_time, 'UW0101' FROM q WHERE upper(trim(high_risk_item)) = 'Y'
    UNION ALL SELECT quote_reference, created_time, 'UW0106' FROM q WHERE upper(trim(bankrupt)) = 'Y'
    UNION ALL SELECT quote_reference, created_time, 'UW0114' FROM q WHERE premium_before_tax > 1000 AND upper(trim(cover_level)) = 'STANDARD'
)
SELECT quote_reference, created_time, rule_code FROM hits
