SELECT holder_id, substring(address_line1, 1, 50) AS addr50, substring(address_line1, 1, 100) AS addr100,
       substring(email, 1, 50) AS email50, CAST(joint_sequence AS VARCHAR) AS seq_text,
       strftime(date_of_birth, '%Y-%m-%d') AS dob_text
FROM policy_holder
