SELECT peril, event_name, start_date, end_date, event_flag, change_date, processed_ts
FROM event_list
WHERE processed_ts = (SELECT max(processed_ts) FROM event_list) AND event_flag = 'Y'
