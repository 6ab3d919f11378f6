SELECT claim_number, book, claim_state, loss_cause_description, sub_loss_cause_description,
       line_of_business, business_code, policy_number, policy_source_system, source_system,
       policy_effective_date, reported_date, scd_start, scd_end
FROM (SELECT DISTINCT * FROM claim_hist WHERE retired_flag = 0 AND claim_state IS NOT NULL AND claim_state <> 'Draft'
      AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00')
