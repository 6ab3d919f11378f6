WITH causes(cause, peril) AS (
    VALUES ('Flood', 'FLOOD'), ('Storm', 'STORM'), ('Escape of Water', 'EOW'), ('Escape of Oil', 'EOW'),
           ('Accidental Discharge of Sprinklers', 'EOW'), ('Leakage Beverage', 'EOW'),
           ('Leakage Fuel', 'EOW'), ('Loss of Oil or Metered Water', 'EOW')
),
losses AS (
    SELECT DISTINCT t.claim_number, l.cal_date AS day, c.peril
    FROM claim_txn t JOIN cal_day l ON l.date_id = t.loss_date_id
    JOIN claim_hist h ON h.claim_number = t.claim_number JOIN causes c ON c.cause = h.loss_cause_description
    WHERE t.book = 'property' AND h.retired_flag = 0 AND h.claim_state <> 'Draft'
      AND h.scd_start < TIMESTAMP '2026-07-01' AND h.scd_end >= TIMESTAMP '2026-07-01'
      AND NOT EXISTS (SELECT 1 FROM event_list e
                      WHERE e.event_flag = 'Y' AND e.processed_ts = (SELECT max(processed_ts) FROM event_list)
                        AND e.peril = c.peril AND l.cal_date BETWEEN e.start_date AND e.end_date)
),
totals AS (SELECT peril, count(*) AS n, max(day) - min(day) + 1 AS d, min(day) AS first_day, max(day) AS last_day FROM losses GROUP BY peril),
starts AS (SELECT peril, n, d, CAST(unnest(generate_series(first_day - 6, last_day, INTERVAL 1 DAY)) AS DATE) AS week FROM totals),
busy AS (
    SELECT s.peril, week FROM starts s JOIN losses l ON l.peril = s.peril AND l.day BETWEEN week AND week + 6
    GROUP BY s.peril, week, n, d HAVING count(*) >= 5 AND count(*) * d >= 35 * n
),
marked AS (
    SELECT peril, week, CASE WHEN week - lag(week) OVER (PARTITION BY peril ORDER BY week) <= 6 THEN 0 ELSE 1 END AS apart FROM busy
),
periods AS (SELECT peril, week, sum(apart) OVER (PARTITION BY peril ORDER BY week) AS period FROM marked),
spans AS (SELECT peril, period, min(week) AS first_day, max(week) + 6 AS last_day FROM periods GROUP BY peril, period)
SELECT s.peril, min(l.day) AS first_date, max(l.day) AS last_date, count(*) AS losses
FROM spans s JOIN losses l ON l.peril = s.peril AND l.day BETWEEN s.first_day AND s.last_day
GROUP BY s.peril, s.period
