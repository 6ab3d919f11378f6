SELECT policy_number, CAST(slot AS INTEGER) AS slot, holder_id, first_name, last_name
FROM (
    SELECT *, rank() OVER (PARTITION BY policy_number ORDER BY joint_sequence ASC NULLS LAST) AS slot
    FROM policy_holder WHERE holder_type = 'Joint Policy Holder'
) WHERE slot <= 2
