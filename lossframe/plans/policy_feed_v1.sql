WITH e AS (
    SELECT ir.*, b.brand_code, cr.cal_date AS created, cs.cal_date AS contract_start, ce.cal_date AS contract_end,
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
),
ranked AS (
    SELECT policy_number, first_name, last_name,
           rank() OVER (PARTITION BY policy_number ORDER BY joint_sequence ASC NULLS LAST) AS slot
    FROM policy_holder WHERE holder_type = 'Joint Policy Holder'
),
ji AS (
    SELECT DISTINCT policy_number,
           CASE WHEN holder_type = 'Joint Policy Holder' AND joint_sequence IS NOT NULL AND joint_sequence <> 0
                THEN '1' ELSE '0' END AS ind
    FROM policy_holder
),
header AS (
    SELECT 'PL2701100630| 10012027| 063000| ' || CAST(count(CASE WHEN transaction_type = 'New Business' THEN 1 END) AS VARCHAR) || '| ' || CAST(count(CASE WHEN transaction_type IN ('Policy Change', 'Amendment') THEN 1 END) AS VARCHAR) || '| ' || CAST(count(CASE WHEN transaction_type = 'Renewal' THEN 1 END) AS VARCHAR) || '| ' || CAST(count(CASE WHEN transaction_type = 'Cancellation' THEN 1 END) AS VARCHAR) || '| ' || CAST(count(policy_number) AS VARCHAR) AS "POLICY-REF", '' AS "POLICY-PROD", CAST(NULL AS VARCHAR) AS "POLICY-SEQ", '' AS "TRANS-DATE", '' AS "TRANS-TIME", CAST(NULL AS VARCHAR) AS "AMEND-SEQ", '' AS "TRANS-TYPE", '' AS "TRANS-DESC", '' AS "POLICY-STATUS", '' AS "SCHEME", '' AS "BRAND", '' AS "INCEP-DATE", '' AS "INCEP-TIME", '' AS "EFF-DATE", '' AS "EFF-TIME", '' AS "EXPIRY-DATE", '' AS "CLIENT-REF", '' AS "RENTERS-FLAG", '' AS "HOME-POL-IND", '' AS "CONTACT-DETAIL", '' AS "TITLE", '' AS "FORENAME", '' AS "SURNAME", '' AS "DOB-DATE", '' AS "CLIENT-VIP", '' AS "HOME-PHONE", '' AS "WORK-PHONE", '' AS "MOBILE-PHONE", '' AS "OTHER-PHONE", '' AS "CLIENT-ADD-1", '' AS "CLIENT-ADD-2", '' AS "CLIENT-ADD-3", '' AS "CLIENT-ADD-4", '' AS "CLIENT-ADD-5", '' AS "CLIENT-PST-CDE", '' AS "HEAT-SOURCE", '' AS "BOILER-AGE", '' AS "BOILER-MAKE", '' AS "BOILER-MODEL", '' AS "HEAT-TYPE", '' AS "COVER-LEVEL", '' AS "LEVEL-DESC", '' AS "HEAT", '' AS "WATER", '' AS "ELECTRICITY", '' AS "LOCKS", '' AS "EMAIL-ADDRESS", '' AS "CUSTOMER2 FORENAME", '' AS "CUSTOMER2 SURNAME", '' AS "CUSTOMER3 FORENAME", '' AS "CUSTOMER3 SURNAME", '' AS "VULNERABLE-CUSTOMER", '' AS "JOINT ACCOUNT HOLDER IND"
    FROM e HAVING count(*) > 0
),
detail AS (
    SELECT substring(e.policy_number, 1, 50) AS "POLICY-REF", 'HE' AS "POLICY-PROD", CAST(e.policy_sequence AS VARCHAR) AS "POLICY-SEQ", strftime(e.created, '%d%m%Y') AS "TRANS-DATE", strftime(e.created_time, '%H%M%S') AS "TRANS-TIME", CAST(e.policy_sequence AS VARCHAR) AS "AMEND-SEQ", substring(CASE e.transaction_type WHEN 'New Business' THEN 'N' WHEN 'Policy Change' THEN 'A' WHEN 'Amendment' THEN 'A' WHEN 'Renewal' THEN 'R' WHEN 'Cancellation' THEN 'C' WHEN 'Reinstatement' THEN 'I' ELSE e.transaction_type END, 1, 50) AS "TRANS-TYPE", substring(CASE e.transaction_type WHEN 'New Business' THEN 'NEW' WHEN 'Policy Change' THEN 'AMD' WHEN 'Amendment' THEN 'AMD' WHEN 'Renewal' THEN 'REN' WHEN 'Cancellation' THEN 'CAN' WHEN 'Reinstatement' THEN 'RIN' ELSE e.transaction_type END, 1, 50) AS "TRANS-DESC", CASE WHEN e.cancel_reason_id = 0 THEN 'C' ELSE 'Z' END AS "POLICY-STATUS", substring(CASE WHEN e.brand_code = 'Northgate' AND e.coverage_product = 'Standard' THEN '101' WHEN e.brand_code = 'Northgate' AND e.coverage_product = 'Enhanced' THEN '102' WHEN e.brand_code = 'Harbour Mutual' THEN '201' WHEN e.brand_code = 'Tidewell' AND e.coverage_product = 'Renters' THEN '301' WHEN e.brand_code = 'Tidewell' THEN '302' WHEN e.brand_code = 'Larkspur' THEN '401' ELSE 'Unknown Scheme:  for ' || e.brand_code || ' ' || e.coverage_product END, 1, 50) AS "SCHEME", substring(CASE WHEN e.brand_code IN ('Northgate', 'Harbour Mutual', 'Kestrel Direct') THEN 'NG' WHEN e.brand_code = 'Tidewell' THEN 'TW' WHEN e.brand_code = 'Larkspur' THEN 'LK' ELSE e.brand_code END, 1, 50) AS "BRAND", strftime(e.contract_start, '%d%m%Y') AS "INCEP-DATE", '000000' AS "INCEP-TIME", strftime(e.effective_from, '%d%m%Y') AS "EFF-DATE", '000000' AS "EFF-TIME", strftime(e.contract_end, '%d%m%Y') AS "EXPIRY-DATE", substring(e.account_number, 1, 50) AS "CLIENT-REF", CASE WHEN e.coverage_product = 'Renters' THEN 'Y' ELSE 'N' END AS "RENTERS-FLAG", 'Y' AS "HOME-POL-IND", substring(substring(ph.title || ' ' || ph.first_name || ' ' || ph.last_name, 1, 50), 1, 50) AS "CONTACT-DETAIL", substring(ph.title, 1, 50) AS "TITLE", substring(ph.first_name, 1, 50) AS "FORENAME", substring(ph.last_name, 1, 50) AS "SURNAME", strftime(ph.date_of_birth, '%d%m%Y') AS "DOB-DATE", '' AS "CLIENT-VIP", substring(coalesce(ph.home_phone, ' '), 1, 50) AS "HOME-PHONE", substring(coalesce(ph.work_phone, ' '), 1, 50) AS "WORK-PHONE", substring(coalesce(ph.mobile_phone, ' '), 1, 50) AS "MOBILE-PHONE", ' ' AS "OTHER-PHONE", substring(rp.address_line1, 1, 100) AS "CLIENT-ADD-1", substring(rp.address_line2, 1, 100) AS "CLIENT-ADD-2", substring(rp.address_line3, 1, 100) AS "CLIENT-ADD-3", '' AS "CLIENT-ADD-4", '' AS "CLIENT-ADD-5", substring(rp.postcode, 1, 50) AS "CLIENT-PST-CDE", '' AS "HEAT-SOURCE", '' AS "BOILER-AGE", '' AS "BOILER-MAKE", '' AS "BOILER-MODEL", '' AS "HEAT-TYPE", substring(CASE WHEN e.brand_code = 'Northgate' AND e.coverage_product = 'Standard' THEN '2312' WHEN e.brand_code = 'Northgate' AND e.coverage_product = 'Enhanced' THEN '2288' WHEN e.brand_code = 'Harbour Mutual' THEN '2312' WHEN e.brand_code = 'Tidewell' AND e.coverage_product = 'Renters' THEN '2312' WHEN e.brand_code = 'Tidewell' THEN '2288' WHEN e.brand_code = 'Larkspur' THEN '2312' ELSE 'Unknown Coverlevel:  for ' || e.brand_code || ' ' || e.coverage_product END, 1, 50) AS "COVER-LEVEL", '' AS "LEVEL-DESC", '' AS "HEAT", '' AS "WATER", '' AS "ELECTRICITY", '' AS "LOCKS", substring(substring(ph.email, 1, 50), 1, 50) AS "EMAIL-ADDRESS", substring(s1.first_name, 1, 50) AS "CUSTOMER2 FORENAME", substring(s1.last_name, 1, 50) AS "CUSTOMER2 SURNAME", substring(s2.first_name, 1, 50) AS "CUSTOMER3 FORENAME", substring(s2.last_name, 1, 50) AS "CUSTOMER3 SURNAME", substring(ph.vulnerable_ind, 1, 50) AS "VULNERABLE-CUSTOMER", ji.ind AS "JOINT ACCOUNT HOLDER IND"
    FROM e
    LEFT JOIN policy_holder ph ON ph.holder_id = e.holder_id AND ph.holder_type = 'Primary Holder'
    LEFT JOIN risk_property rp ON rp.property_id = e.property_id
    LEFT JOIN (SELECT DISTINCT policy_number, first_name, last_name FROM ranked WHERE slot = 1) s1 ON s1.policy_number = e.policy_number
LEFT JOIN (SELECT DISTINCT policy_number, first_name, last_name FROM ranked WHERE slot = 2) s2 ON s2.policy_number = e.policy_number
    LEFT JOIN ji ON ji.policy_number = e.policy_number
)
SELECT * FROM header
UNION
SELECT * FROM detail
