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
    SELECT Contract, CASE WHEN tenure <= 6 THEN '1. 0-6 mo (new)'
     WHEN tenure <= 12 THEN '2. 7-12 mo'
     WHEN tenure <= 24 THEN '3. 13-24 mo'
     WHEN tenure <= 48 THEN '4. 25-48 mo'
     ELSE '5. 49+ mo (loyal)' END AS tenure_cohort, count(*) AS customer_count,
    CAST(sum(CASE WHEN Churn IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned,
    CAST(sum(CAST(round(MonthlyCharges * 100.0) AS BIGINT)) AS BIGINT) AS charge_cents,
    count(MonthlyCharges) AS charge_n
    FROM customers GROUP BY 1, 2
)
SELECT Contract, tenure_cohort, customer_count, CAST((20000 * CAST(churned AS BIGINT) + customer_count) // (2 * customer_count) AS DOUBLE) / 100.0 AS churn_rate_pct,
       CASE WHEN charge_n > 0 THEN CAST(CASE WHEN charge_cents < 0 THEN -((2 * abs(charge_cents) + charge_n) // (2 * charge_n)) ELSE (2 * charge_cents + charge_n) // (2 * charge_n) END AS DOUBLE) / 100.0 END AS avg_monthly_charges
FROM counters ORDER BY Contract NULLS FIRST, tenure_cohort
