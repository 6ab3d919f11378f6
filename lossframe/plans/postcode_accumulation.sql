WITH seen AS (
    SELECT DISTINCT policy_number, policy_sequence, transaction_type, contract_start_date_id,
           contract_end_date_id, property_id, emergency_cover_flag
    FROM insured_risk WHERE effective_from_id <= 20260715
),
latest AS (
    SELECT * FROM seen s
    WHERE policy_sequence = (SELECT max(policy_sequence) FROM seen x WHERE x.policy_number = s.policy_number)
),
places AS (
    SELECT DISTINCT property_id, upper(regexp_replace(postcode, '[^A-Za-z0-9]', '', 'g')) AS code FROM risk_property
)
SELECT CASE WHEN length(code) >= 5 THEN left(code, length(code) - 3) END AS district,
       count(*) AS policies, count(DISTINCT l.property_id) AS properties,
       count(*) FILTER (WHERE emergency_cover_flag = 1) AS emergency_cover
FROM latest l LEFT JOIN places p ON p.property_id = l.property_id
WHERE contract_start_date_id <= 20260715 AND contract_end_date_id >= 20260715
  AND coalesce(transaction_type, '') NOT IN ('Cancellation', 'Lapse')
GROUP BY 1
