WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
single_version AS (
    SELECT customerID FROM versions GROUP BY customerID HAVING count(*) = 1
),
customers AS (
    SELECT * FROM versions WHERE customerID IN (SELECT customerID FROM single_version)
),
stacked AS (
    SELECT 'gender' AS column_name, CAST(gender AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'SeniorCitizen' AS column_name, CAST(SeniorCitizen AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'Partner' AS column_name, CAST(Partner AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'Dependents' AS column_name, CAST(Dependents AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'tenure' AS column_name, CAST(tenure AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'PhoneService' AS column_name, CAST(PhoneService AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'MultipleLines' AS column_name, CAST(MultipleLines AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'InternetService' AS column_name, CAST(InternetService AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'OnlineSecurity' AS column_name, CAST(OnlineSecurity AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'OnlineBackup' AS column_name, CAST(OnlineBackup AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'DeviceProtection' AS column_name, CAST(DeviceProtection AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'TechSupport' AS column_name, CAST(TechSupport AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'StreamingTV' AS column_name, CAST(StreamingTV AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'StreamingMovies' AS column_name, CAST(StreamingMovies AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'Contract' AS column_name, CAST(Contract AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'PaperlessBilling' AS column_name, CAST(PaperlessBilling AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'PaymentMethod' AS column_name, CAST(PaymentMethod AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'MonthlyCharges' AS column_name, CAST(MonthlyCharges AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'TotalCharges' AS column_name, CAST(TotalCharges AS VARCHAR) AS value, Churn, MonthlyCharges FROM customers
),
counters AS (
    SELECT column_name, value, count(*) AS customer_count,
    CAST(sum(CASE WHEN Churn IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned,
    CAST(sum(CAST(round(MonthlyCharges * 100.0) AS BIGINT)) AS BIGINT) AS charge_cents,
    count(MonthlyCharges) AS charge_n
    FROM stacked GROUP BY column_name, value
)
SELECT column_name, value, customer_count, CAST((20000 * CAST(churned AS BIGINT) + customer_count) // (2 * customer_count) AS DOUBLE) / 100.0 AS churn_rate_pct,
       CASE WHEN charge_n > 0 THEN CAST(CASE WHEN charge_cents < 0 THEN -((2 * abs(charge_cents) + charge_n) // (2 * charge_n)) ELSE (2 * charge_cents + charge_n) // (2 * charge_n) END AS DOUBLE) / 100.0 END AS avg_monthly_charges
FROM counters
