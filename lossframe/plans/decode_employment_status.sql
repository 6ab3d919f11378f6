SELECT DISTINCT quote_reference, created_time, employment_status,
       CASE employment_status WHEN 'E' THEN 'Employed (Full time)' WHEN 'P' THEN 'Employed (Part time)'
            WHEN 'S' THEN 'Self employed' WHEN 'R' THEN 'Retired' WHEN 'U' THEN 'Unemployed'
            WHEN 'F' THEN 'Full time education (student)' WHEN 'H' THEN 'Household duties'
            ELSE employment_status END AS employment_label,
       coalesce(employment_status IN ('E', 'P', 'S', 'R', 'U', 'F', 'H'), false) AS was_code
FROM quote_fact
