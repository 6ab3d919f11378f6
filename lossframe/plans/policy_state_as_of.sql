SELECT policy_number, policy_sequence, transaction_type, coverage_product, contract_start_date_id,
       contract_end_date_id, cancel_reason_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY policy_sequence DESC) AS rn
    FROM insured_risk WHERE effective_from_id <= 20260715
) WHERE rn = 1
