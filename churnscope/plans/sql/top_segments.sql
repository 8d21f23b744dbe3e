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
    SELECT 'Contract Type' AS segment_type, Contract AS segment_value, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'Payment Method', PaymentMethod, Churn, MonthlyCharges FROM customers
    UNION ALL SELECT 'Internet Service', InternetService, Churn, MonthlyCharges FROM customers
),
counters AS (
    SELECT segment_type, segment_value, count(*) AS customer_count,
    CAST(sum(CASE WHEN Churn IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned,
    CAST(sum(CAST(round(MonthlyCharges * 100.0) AS BIGINT)) AS BIGINT) AS charge_cents,
    count(MonthlyCharges) AS charge_n
    FROM stacked GROUP BY segment_type, segment_value
),
report AS (
    SELECT segment_type, segment_value, customer_count, CAST((20000 * CAST(churned AS BIGINT) + customer_count) // (2 * customer_count) AS DOUBLE) / 100.0 AS churn_rate_pct,
       CASE WHEN charge_n > 0 THEN CAST(CASE WHEN charge_cents < 0 THEN -((2 * abs(charge_cents) + charge_n) // (2 * charge_n)) ELSE (2 * charge_cents + charge_n) // (2 * charge_n) END AS DOUBLE) / 100.0 END AS avg_monthly_charges FROM counters
)
SELECT CAST(row_number() OVER (ORDER BY churn_rate_pct DESC, segment_type NULLS FIRST, segment_value NULLS FIRST) AS INTEGER) AS rank,
       segment_type, segment_value, customer_count, churn_rate_pct, avg_monthly_charges
FROM report
ORDER BY rank
LIMIT 8
