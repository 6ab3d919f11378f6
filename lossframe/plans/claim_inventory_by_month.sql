WITH months AS (
    SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH AS next_month
    FROM generate_series((SELECT date_trunc('month', min(scd_start)) FROM claim_hist)::TIMESTAMP,
                         TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) s(m)
),
states AS (
    SELECT book, coalesce(claim_number, '?') AS claim, month, bool_or(claim_state IN ('Open', 'Reopened')) AS is_open
    FROM claim_hist JOIN months ON scd_start < next_month AND scd_end >= next_month
    WHERE retired_flag = 0 AND claim_state <> 'Draft'
    GROUP BY ALL
),
moves AS (
    SELECT s.book, s.month, s.is_open AND p.claim IS NULL AS opened, s.is_open AND NOT p.is_open AS reopened, false AS closed
    FROM states s LEFT JOIN states p ON p.book = s.book AND p.claim = s.claim AND p.month = s.month - INTERVAL 1 MONTH
    UNION ALL
    SELECT p.book, CAST(p.month + INTERVAL 1 MONTH AS DATE), false, false, true
    FROM states p LEFT JOIN states s ON s.book = p.book AND s.claim = p.claim AND s.month = p.month + INTERVAL 1 MONTH
    WHERE p.is_open AND NOT coalesce(s.is_open, false) AND p.month < DATE '2026-06-01'
),
books AS (SELECT book, min(month) AS first_month FROM states GROUP BY book)
SELECT b.book, m.month, count(*) FILTER (WHERE opened) AS opened, count(*) FILTER (WHERE reopened) AS reopened,
       count(*) FILTER (WHERE closed) AS closed,
       (SELECT count(*) FROM states s WHERE s.book = b.book AND s.month = m.month AND s.is_open) AS open_claims
FROM books b JOIN months m ON m.month >= b.first_month LEFT JOIN moves v ON v.book = b.book AND v.month = m.month
GROUP BY b.book, m.month
