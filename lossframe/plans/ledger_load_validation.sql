SELECT t.txn_id, t.claim_number,
       CASE WHEN regexp_full_match(coalesce(t.claim_number, ''), '[0-9]{1,9}')
            THEN repeat('0', 9 - length(t.claim_number)) || t.claim_number END AS claim_key,
       t.loaded_at,
       CASE WHEN NOT regexp_full_match(coalesce(t.claim_number, ''), '[0-9]{1,9}') THEN 'claim_number'
            WHEN t.book IS NULL OR t.book NOT IN ('motor', 'property') THEN 'book'
            WHEN t.cost_type IS NULL OR t.cost_type NOT IN ('Payment', 'Reserve', 'Recovery', 'RecoveryReserve') THEN 'cost_type'
            WHEN t.amount IS NULL THEN 'amount'
            WHEN NOT EXISTS (SELECT 1 FROM cal_day c WHERE c.date_id = t.transaction_date_id) THEN 'transaction_date'
            WHEN NOT EXISTS (SELECT 1 FROM cal_day c WHERE c.date_id = t.loss_date_id) THEN 'loss_date'
       END AS reason
FROM claim_txn t
