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
SELECT e.policy_number, e.policy_sequence, e.brand_code, e.coverage_product, e.transaction_type,
       e.cancel_reason_id, ph.holder_id, ph.first_name, ph.last_name, rp.postcode,
       e.contract_start, e.contract_end, e.effective_from, e.created_time
FROM e
LEFT JOIN policy_holder ph ON ph.holder_id = e.holder_id AND ph.holder_type = 'Primary Holder'
LEFT JOIN risk_property rp ON rp.property_id = e.property_id
