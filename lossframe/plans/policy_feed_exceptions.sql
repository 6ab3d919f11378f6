WITH eligible AS (
    SELECT r.*, b.brand_code FROM insured_risk r JOIN brand b USING (brand_id)
    WHERE emergency_cover_flag = 1 AND source_system = 'HPS2'
      AND created_date_id IN (SELECT date_id FROM cal_day) AND accepted_date_id IN (SELECT date_id FROM cal_day)
      AND contract_start_date_id IN (SELECT date_id FROM cal_day) AND contract_end_date_id IN (SELECT date_id FROM cal_day)
      AND effective_from_id IN (SELECT date_id FROM cal_day) AND effective_to_id IN (SELECT date_id FROM cal_day)
),
holders AS (SELECT * FROM policy_holder WHERE holder_type = 'Primary Holder'),
found AS (
    SELECT policy_number, policy_sequence, 'holder' AS defect FROM eligible e
    WHERE NOT EXISTS (SELECT 1 FROM holders h WHERE h.holder_id = e.holder_id)
    UNION
    SELECT eligible.policy_number, eligible.policy_sequence, unnest([
        CASE WHEN date_of_birth IS NULL THEN 'birth_date' END,
        CASE WHEN length(email) > 50 THEN 'email' END,
        CASE WHEN title IS NULL OR first_name IS NULL OR last_name IS NULL
                  OR length(title) + length(first_name) + length(last_name) + 2 > 50 THEN 'name' END,
        CASE WHEN home_phone IS NULL AND work_phone IS NULL AND mobile_phone IS NULL THEN 'phone' END])
    FROM eligible JOIN holders USING (holder_id)
    UNION
    SELECT eligible.policy_number, eligible.policy_sequence, 'postcode' FROM eligible LEFT JOIN risk_property p USING (property_id)
    WHERE p.postcode IS NULL
    UNION
    SELECT policy_number, policy_sequence, 'scheme' FROM eligible
    WHERE NOT coalesce(brand_code IN ('Harbour Mutual', 'Tidewell', 'Larkspur')
                       OR brand_code = 'Northgate' AND coverage_product IN ('Standard', 'Enhanced'), false)
)
SELECT policy_number, policy_sequence, list(defect ORDER BY defect) AS defects
FROM found WHERE defect IS NOT NULL GROUP BY policy_number, policy_sequence
