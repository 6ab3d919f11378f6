SELECT DISTINCT policy_number FROM insured_risk
WHERE emergency_cover_flag = 1 AND created_date_id BETWEEN 20100101 AND 20281231
