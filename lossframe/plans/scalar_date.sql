SELECT d.transaction_date_id, c.cal_date AS d, CAST(date_trunc('month', c.cal_date) AS DATE) AS month_start,
       CAST(c.cal_date - INTERVAL 1 DAY AS DATE) AS prev_day,
       CAST((year(c.cal_date) - 2016) * 12 + month(c.cal_date) - 1 AS INTEGER) AS months_since_2016,
       strftime(c.cal_date, '%d%m%Y') AS ddmmyyyy, strftime(c.cal_date, '%Y-%m-%d') AS iso
FROM (SELECT DISTINCT transaction_date_id FROM claim_txn) d JOIN cal_day c ON c.date_id = d.transaction_date_id
