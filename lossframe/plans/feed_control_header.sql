WITH e AS (
    SELECT ir.*, b.brand_code, cs.cal_date AS contract_start, ce.cal_date AS contract_end,
           ef.cal_date AS effective_from
    FROM insured_risk ir
    JOIN brand b ON b.brand_id = ir.brand_id
    JOIN cal_day cr ON cr.date_id = ir.created_date_id
    JOIN cal_day ac ON ac.date_id = ir.accepted_date_id
    JOIN cal_day cs ON cs.date_id = ir.contract_start_date_id
    JOIN cal_day ce ON ce.date_id = ir.contract_end_date_id
    JOIN cal_day ef ON ef.date_id = ir.effective_from_id
    JOIN cal_day et ON et.date_id = ir.effective_to_id
    WHERE ir.emergency_cover_flag = 1 AND ir.source_system = 'HPS2'
)
SELECT 'PL2701100630| 10012027| 063000| '
       || CAST(count(CASE WHEN transaction_type = 'New Business' THEN 1 END) AS VARCHAR) || '| '
       || CAST(count(CASE WHEN transaction_type IN ('Policy Change', 'Amendment') THEN 1 END) AS VARCHAR) || '| '
       || CAST(count(CASE WHEN transaction_type = 'Renewal' THEN 1 END) AS VARCHAR) || '| '
       || CAST(count(CASE WHEN transaction_type = 'Cancellation' THEN 1 END) AS VARCHAR) || '| '
       || CAST(count(policy_number) AS VARCHAR) AS header
FROM e HAVING count(*) > 0
