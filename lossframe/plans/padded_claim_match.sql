SELECT claim_number,
       repeat('0', greatest(9 - length(claim_number), 0)) || claim_number AS claim_key,
       EXISTS (SELECT 1 FROM claim_hist h
               WHERE h.claim_number = repeat('0', greatest(9 - length(t.claim_number), 0)) || t.claim_number) AS matched,
       count(*) AS line_count
FROM claim_txn t WHERE book = 'motor'
GROUP BY claim_number
