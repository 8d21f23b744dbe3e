WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
single_version AS (
    SELECT customerID FROM versions GROUP BY customerID HAVING count(*) = 1
),
customers AS (
    SELECT * FROM versions WHERE customerID IN (SELECT customerID FROM single_version)
),
counters AS (
    SELECT CAST(CAST((OnlineSecurity IS NOT DISTINCT FROM 'Yes') AS INTEGER) + CAST((OnlineBackup IS NOT DISTINCT FROM 'Yes') AS INTEGER) + CAST((DeviceProtection IS NOT DISTINCT FROM 'Yes') AS INTEGER) + CAST((TechSupport IS NOT DISTINCT FROM 'Yes') AS INTEGER) + CAST((StreamingTV IS NOT DISTINCT FROM 'Yes') AS INTEGER) + CAST((StreamingMovies IS NOT DISTINCT FROM 'Yes') AS INTEGER) AS INTEGER) AS num_addon_services, count(*) AS customer_count,
    CAST(sum(CASE WHEN Churn IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned,
    CAST(sum(CAST(round(MonthlyCharges * 100.0) AS BIGINT)) AS BIGINT) AS charge_cents,
    count(MonthlyCharges) AS charge_n
    FROM customers GROUP BY 1
)
SELECT num_addon_services, customer_count, CAST((20000 * CAST(churned AS BIGINT) + customer_count) // (2 * customer_count) AS DOUBLE) / 100.0 AS churn_rate_pct
FROM counters ORDER BY num_addon_services
