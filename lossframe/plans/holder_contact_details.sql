SELECT holder_id, policy_number,
       substring(title || ' ' || first_name || ' ' || last_name, 1, 50) AS contact_detail,
       strftime(date_of_birth, '%d%m%Y') AS dob,
       coalesce(home_phone, ' ') AS home_phone, coalesce(work_phone, ' ') AS work_phone,
       coalesce(mobile_phone, ' ') AS mobile_phone, substring(email, 1, 50) AS email
FROM policy_holder
