SELECT DISTINCT quote_reference, created_time, voluntary_excess_amount, compulsory_excess_amount,
       policy_excess_amount, voluntary_excess_amount + compulsory_excess_amount AS expected,
       policy_excess_amount = voluntary_excess_amount + compulsory_excess_amount AS matches
FROM quote_fact
