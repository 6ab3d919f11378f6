SELECT DISTINCT accepts_policy_number, bound_channel_id, transaction_channel_id,
       bound_channel_id IS DISTINCT FROM transaction_channel_id AS channels_differ
FROM quote_fact WHERE accepts_policy_number IS NOT NULL
