SELECT holder_id, policy_number,
       CASE WHEN holder_type = 'Joint Policy Holder' AND joint_sequence IS NOT NULL AND joint_sequence <> 0
            THEN '1' ELSE '0' END AS indicator
FROM policy_holder
