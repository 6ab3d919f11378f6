WITH pairs AS (
    SELECT DISTINCT q.quote_reference, g.rule_code
    FROM quote_fact q JOIN uw_rule_group g ON g.rule_group_id = q.rule_group_id
),
total AS (SELECT count(DISTINCT quote_reference) AS n FROM pairs)
SELECT p.rule_code, (SELECT min(rule_description) FROM uw_rule_group g WHERE g.rule_code = p.rule_code) AS rule_description,
       count(*) AS quotes, count(*) / (SELECT n FROM total) AS share
FROM pairs p GROUP BY p.rule_code
