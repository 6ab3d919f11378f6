SELECT claim_number, CAST(count(*) AS INTEGER) AS live_versions,
       list_sort(list_distinct(list(claim_state))) AS states
FROM (SELECT DISTINCT * FROM claim_hist WHERE retired_flag = 0 AND claim_state IS NOT NULL AND claim_state <> 'Draft'
      AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00')
GROUP BY claim_number HAVING count(*) >= 2
