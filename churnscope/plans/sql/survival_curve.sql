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
)
SELECT contract_group AS contract, CAST(m AS INTEGER) AS tenure, at_risk, left_count, left_count / at_risk AS loss_rate,
       list_reduce(list(1 - left_count / at_risk) OVER (PARTITION BY contract_group ORDER BY m), lambda a, b: a * b) AS share_remaining
FROM counted
