WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
single_version AS (
    SELECT customerID FROM versions GROUP BY customerID HAVING count(*) = 1
),
customers AS (
    SELECT * FROM versions WHERE customerID IN (SELECT customerID FROM single_version)
),
feed AS (
    SELECT DISTINCT * FROM subscriber_updates
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, update_id DESC) AS rn FROM feed
    ) WHERE rn = 1
),
current_state AS (
    SELECT coalesce(w.customerID, b.customerID) AS customerID,
           CASE WHEN w.update_id IS NOT NULL THEN w.gender ELSE b.gender END AS gender, CASE WHEN w.update_id IS NOT NULL THEN w.SeniorCitizen ELSE b.SeniorCitizen END AS SeniorCitizen, CASE WHEN w.update_id IS NOT NULL THEN w.Partner ELSE b.Partner END AS Partner, CASE WHEN w.update_id IS NOT NULL THEN w.Dependents ELSE b.Dependents END AS Dependents, CASE WHEN w.update_id IS NOT NULL THEN w.tenure ELSE b.tenure END AS tenure, CASE WHEN w.update_id IS NOT NULL THEN w.PhoneService ELSE b.PhoneService END AS PhoneService, CASE WHEN w.update_id IS NOT NULL THEN w.MultipleLines ELSE b.MultipleLines END AS MultipleLines, CASE WHEN w.update_id IS NOT NULL THEN w.InternetService ELSE b.InternetService END AS InternetService, CASE WHEN w.update_id IS NOT NULL THEN w.OnlineSecurity ELSE b.OnlineSecurity END AS OnlineSecurity, CASE WHEN w.update_id IS NOT NULL THEN w.OnlineBackup ELSE b.OnlineBackup END AS OnlineBackup, CASE WHEN w.update_id IS NOT NULL THEN w.DeviceProtection ELSE b.DeviceProtection END AS DeviceProtection, CASE WHEN w.update_id IS NOT NULL THEN w.TechSupport ELSE b.TechSupport END AS TechSupport, CASE WHEN w.update_id IS NOT NULL THEN w.StreamingTV ELSE b.StreamingTV END AS StreamingTV, CASE WHEN w.update_id IS NOT NULL THEN w.StreamingMovies ELSE b.StreamingMovies END AS StreamingMovies, CASE WHEN w.update_id IS NOT NULL THEN w.Contract ELSE b.Contract END AS Contract, CASE WHEN w.update_id IS NOT NULL THEN w.PaperlessBilling ELSE b.PaperlessBilling END AS PaperlessBilling, CASE WHEN w.update_id IS NOT NULL THEN w.PaymentMethod ELSE b.PaymentMethod END AS PaymentMethod, CASE WHEN w.update_id IS NOT NULL THEN w.MonthlyCharges ELSE b.MonthlyCharges END AS MonthlyCharges, CASE WHEN w.update_id IS NOT NULL THEN w.TotalCharges ELSE b.TotalCharges END AS TotalCharges, CASE WHEN w.update_id IS NOT NULL THEN w.Churn ELSE b.Churn END AS Churn,
           w.update_id AS last_update_id, CAST(w.changed_at AS TIMESTAMP) AS last_changed_at
    FROM customers b FULL OUTER JOIN winners w ON b.customerID = w.customerID
    WHERE w.update_id IS NULL OR w.op <> 'delete'
),
stacked AS (
    SELECT 'Contract Type' AS segment_type, Contract AS segment_value, Churn, MonthlyCharges FROM current_state
    UNION ALL SELECT 'Payment Method', PaymentMethod, Churn, MonthlyCharges FROM current_state
    UNION ALL SELECT 'Internet Service', InternetService, Churn, MonthlyCharges FROM current_state
),
counters AS (
    SELECT segment_type, segment_value, count(*) AS customer_count,
    CAST(sum(CASE WHEN Churn IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned,
    CAST(sum(CAST(round(MonthlyCharges * 100.0) AS BIGINT)) AS BIGINT) AS charge_cents,
    count(MonthlyCharges) AS charge_n
    FROM stacked GROUP BY segment_type, segment_value
)
SELECT segment_type, segment_value, customer_count, CAST((20000 * CAST(churned AS BIGINT) + customer_count) // (2 * customer_count) AS DOUBLE) / 100.0 AS churn_rate_pct,
       CASE WHEN charge_n > 0 THEN CAST(CASE WHEN charge_cents < 0 THEN -((2 * abs(charge_cents) + charge_n) // (2 * charge_n)) ELSE (2 * charge_cents + charge_n) // (2 * charge_n) END AS DOUBLE) / 100.0 END AS avg_monthly_charges
FROM counters
ORDER BY segment_type, churn_rate_pct DESC, segment_value NULLS FIRST
