WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
customers AS (
    SELECT * FROM versions WHERE customerID IN (SELECT customerID FROM versions GROUP BY customerID HAVING count(*) = 1)
),
known AS (
    SELECT *, lower(trim(Contract, ' ')) AS contract_group, Churn IS NOT DISTINCT FROM 'Yes' AS lost FROM customers WHERE tenure >= 0
),
months AS (
    SELECT contract_group, unnest(range(max(tenure) + 1)) AS m FROM known GROUP BY contract_group
),
counted AS (
    SELECT m.contract_group, m.m, count(*) AS at_risk, count(*) FILTER (k.lost AND k.tenure = m.m) AS left_count
    FROM months m JOIN known k ON k.contract_group IS NOT DISTINCT FROM m.contract_group AND k.tenure >= m.m GROUP BY ALL
),
beyond AS (
    SELECT contract_group, count(*) FILTER (lost) / sum(tenure + 1) AS mean_loss FROM known GROUP BY contract_group
),
ahead AS (
    SELECT s.contract_group, s.tenure, s.k, coalesce(c.left_count / c.at_risk, b.mean_loss) AS loss
    FROM (SELECT DISTINCT contract_group, tenure, unnest(range(1, 37)) AS k FROM known) s
    JOIN beyond b ON b.contract_group IS NOT DISTINCT FROM s.contract_group
    LEFT JOIN counted c ON c.contract_group IS NOT DISTINCT FROM s.contract_group AND c.m = s.tenure + s.k
),
stays AS (
    SELECT contract_group, tenure, k, list_reduce(list(1 - loss) OVER (PARTITION BY contract_group, tenure ORDER BY k), lambda a, b: a * b) AS stay FROM ahead
),
expected AS (
    SELECT contract_group, tenure, sum(stay) AS months, sum(stay / pow(1.1, k / 12)) AS discounted FROM stays GROUP BY ALL
)
SELECT k.customerID, k.contract_group AS contract, k.tenure, e.months AS expected_months, k.MonthlyCharges * 0.60 * e.discounted AS discounted_value
FROM known k JOIN expected e ON e.contract_group IS NOT DISTINCT FROM k.contract_group AND e.tenure = k.tenure
WHERE NOT k.lost
