SELECT DISTINCT CAST(cal_year AS INTEGER) AS cal_year,
       CAST(round(CAST(50000 * pow(1.07, cal_year - 1999) AS DECIMAL(38,10)), 4) AS DECIMAL(20,4)) AS threshold
FROM cal_day
