SELECT claim_number, line_category_code, CAST(length(claim_number) AS INTEGER) AS n_chars,
       repeat('0', greatest(9 - length(claim_number), 0)) || claim_number AS padded,
       starts_with(claim_number, '0') AS leading_zero, upper(line_category_code) AS category_upper,
       coalesce(upper(line_category_code) IN ('SALVAGE_INS', 'SUBROG_INS', 'EXCESSCOLL_INS', 'OTHERCOLL_INS'), false) AS is_listed
FROM (SELECT DISTINCT claim_number, line_category_code FROM claim_txn)
