WITH l AS (
    SELECT t.book, t.amount, t.loaded_at, c.cal_date AS d,
           CAST(date_trunc('month', c.cal_date) AS DATE) AS txn_month,
           t.loaded_at >= CAST(CAST(date_trunc('month', c.cal_date) AS DATE) + INTERVAL 1 MONTH + INTERVAL 14 DAY AS TIMESTAMP) AS late
    FROM claim_txn t JOIN cal_day c ON c.date_id = t.transaction_date_id
)
SELECT book, txn_month, count(*) AS lines,
       count(CASE WHEN late THEN 1 END) AS late_lines,
       CAST(coalesce(sum(CASE WHEN late THEN amount END), 0) AS DECIMAL(20,4)) AS late_amount,
       CAST(max(CASE WHEN late THEN date_diff('day', d, CAST(loaded_at AS DATE)) END) AS INTEGER) AS max_delay_days
FROM l GROUP BY book, txn_month
