WITH ev AS (SELECT * FROM event_list WHERE processed_ts = (SELECT max(processed_ts) FROM event_list) AND event_flag = 'Y')
SELECT a.peril, a.event_name AS event_a, b.event_name AS event_b,
       CAST(date_diff('day', greatest(a.start_date, b.start_date), least(a.end_date, b.end_date)) + 1 AS INTEGER) AS overlap_days
FROM ev a JOIN ev b ON a.peril = b.peril AND a.event_name < b.event_name
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
