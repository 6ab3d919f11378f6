SELECT ir.policy_number, ir.policy_sequence,
       CASE WHEN b.brand_code IN ('Northgate', 'Harbour Mutual', 'Kestrel Direct') THEN 'NG'
            WHEN b.brand_code = 'Tidewell' THEN 'TW' WHEN b.brand_code = 'Larkspur' THEN 'LK'
            ELSE b.brand_code END AS brand,
       CASE WHEN b.brand_code = 'Northgate' AND ir.coverage_product = 'Standard' THEN '101'
            WHEN b.brand_code = 'Northgate' AND ir.coverage_product = 'Enhanced' THEN '102'
            WHEN b.brand_code = 'Harbour Mutual' THEN '201'
            WHEN b.brand_code = 'Tidewell' AND ir.coverage_product = 'Renters' THEN '301'
            WHEN b.brand_code = 'Tidewell' THEN '302'
            WHEN b.brand_code = 'Larkspur' THEN '401'
            ELSE 'Unknown Scheme:  for ' || b.brand_code || ' ' || ir.coverage_product END AS scheme,
       CASE WHEN b.brand_code = 'Northgate' AND ir.coverage_product = 'Standard' THEN '2312'
            WHEN b.brand_code = 'Northgate' AND ir.coverage_product = 'Enhanced' THEN '2288'
            WHEN b.brand_code = 'Harbour Mutual' THEN '2312'
            WHEN b.brand_code = 'Tidewell' AND ir.coverage_product = 'Renters' THEN '2312'
            WHEN b.brand_code = 'Tidewell' THEN '2288'
            WHEN b.brand_code = 'Larkspur' THEN '2312'
            ELSE 'Unknown Coverlevel:  for ' || b.brand_code || ' ' || ir.coverage_product END AS cover_level
FROM insured_risk ir JOIN brand b ON b.brand_id = ir.brand_id
