WITH q AS (
    SELECT DISTINCT quote_reference, created_time,
           CAST(date_diff('day',
                CASE WHEN created_date_id BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(created_date_id AS VARCHAR), '%Y%m%d') AS DATE) END,
                CASE WHEN effective_from_id BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(effective_from_id AS VARCHAR), '%Y%m%d') AS DATE) END) AS INTEGER) AS days
    FROM quote_fact
)
SELECT quote_reference, created_time, days,
       CASE WHEN days IS NULL THEN NULL WHEN days < 0 THEN '<0' WHEN days = 0 THEN '0' WHEN days = 1 THEN '1'
            WHEN days <= 5 THEN '2-5' WHEN days <= 10 THEN '6-10' WHEN days <= 30 THEN '11-30' ELSE '31+' END AS band
FROM q
