SELECT business_code,
       CASE WHEN business_code IN ('700', '730') THEN 'SB03'
            WHEN business_code IN ('701', '731', '740') THEN 'SB04'
            WHEN business_code IN ('190', '400', '414', '535') THEN 'SB02'
            ELSE 'XXXXX' END AS sub_brand,
       count(DISTINCT claim_number) AS claims
FROM claim_hist WHERE book = 'property' GROUP BY business_code
