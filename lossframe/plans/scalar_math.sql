SELECT txn_id, amount, CAST(abs(amount) AS DECIMAL(20,4)) AS abs_amount, CAST(-amount AS DECIMAL(20,4)) AS negated,
       CAST(round(amount, 2) AS DECIMAL(20,2)) AS amount_2dp
FROM claim_txn
