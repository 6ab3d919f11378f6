SELECT policy_number, policy_sequence,
       CASE transaction_type WHEN 'New Business' THEN 'N' WHEN 'Policy Change' THEN 'A' WHEN 'Amendment' THEN 'A'
            WHEN 'Renewal' THEN 'R' WHEN 'Cancellation' THEN 'C' WHEN 'Reinstatement' THEN 'I'
            ELSE transaction_type END AS trans_type,
       CASE transaction_type WHEN 'New Business' THEN 'NEW' WHEN 'Policy Change' THEN 'AMD' WHEN 'Amendment' THEN 'AMD'
            WHEN 'Renewal' THEN 'REN' WHEN 'Cancellation' THEN 'CAN' WHEN 'Reinstatement' THEN 'RIN'
            ELSE transaction_type END AS trans_desc,
       CASE WHEN cancel_reason_id = 0 THEN 'C' ELSE 'Z' END AS policy_status,
       CASE WHEN coverage_product = 'Renters' THEN 'Y' ELSE 'N' END AS renters_flag,
       CASE WHEN transaction_type = 'New Business' THEN 1 ELSE 0 END AS nbs_flag,
       CASE WHEN transaction_type IN ('Policy Change', 'Amendment') THEN 1 ELSE 0 END AS mta_flag,
       CASE WHEN transaction_type = 'Renewal' THEN 1 ELSE 0 END AS ren_flag,
       CASE WHEN transaction_type = 'Cancellation' THEN 1 ELSE 0 END AS can_flag,
       CASE WHEN transaction_type = 'Reinstatement' THEN 1 ELSE 0 END AS rin_flag
FROM insured_risk
