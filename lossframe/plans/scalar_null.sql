SELECT holder_id, coalesce(home_phone, ' ') AS home_or_blank, coalesce(mobile_phone, home_phone, work_phone) AS best_phone,
       title || ' ' || first_name || ' ' || last_name AS full_name,
       CAST((title IS NULL)::INT + (email IS NULL)::INT + (home_phone IS NULL)::INT + (work_phone IS NULL)::INT
            + (mobile_phone IS NULL)::INT AS INTEGER) AS missing_fields
FROM policy_holder
