WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
customers AS (
    SELECT * FROM versions WHERE customerID IN (SELECT customerID FROM versions GROUP BY customerID HAVING count(*) = 1)
),
conditions AS (
    SELECT customerID, Churn IS NOT DISTINCT FROM 'Yes' AS lost, unnest(['gender=' || gender, 'SeniorCitizen=' || SeniorCitizen, 'Partner=' || Partner, 'Dependents=' || Dependents, 'PhoneService=' || PhoneService, 'MultipleLines=' || MultipleLines, 'InternetService=' || InternetService, 'OnlineSecurity=' || OnlineSecurity, 'OnlineBackup=' || OnlineBackup, 'DeviceProtection=' || DeviceProtection, 'TechSupport=' || TechSupport, 'StreamingTV=' || StreamingTV, 'StreamingMovies=' || StreamingMovies, 'Contract=' || Contract, 'PaperlessBilling=' || PaperlessBilling, 'PaymentMethod=' || PaymentMethod]) AS c, generate_subscripts(['gender=' || gender, 'SeniorCitizen=' || SeniorCitizen, 'Partner=' || Partner, 'Dependents=' || Dependents, 'PhoneService=' || PhoneService, 'MultipleLines=' || MultipleLines, 'InternetService=' || InternetService, 'OnlineSecurity=' || OnlineSecurity, 'OnlineBackup=' || OnlineBackup, 'DeviceProtection=' || DeviceProtection, 'TechSupport=' || TechSupport, 'StreamingTV=' || StreamingTV, 'StreamingMovies=' || StreamingMovies, 'Contract=' || Contract, 'PaperlessBilling=' || PaperlessBilling, 'PaymentMethod=' || PaymentMethod], 1) AS i
    FROM customers
),
held AS (
    SELECT * FROM conditions WHERE c IS NOT NULL
),
combined AS (
    SELECT [c] AS segment, lost FROM held
    UNION ALL SELECT [a.c, b.c], a.lost FROM held a JOIN held b ON a.customerID = b.customerID AND a.i < b.i
    UNION ALL SELECT [a.c, b.c, d.c], a.lost FROM held a JOIN held b ON a.customerID = b.customerID AND a.i < b.i
              JOIN held d ON a.customerID = d.customerID AND b.i < d.i
    UNION ALL SELECT CAST([] AS VARCHAR[]), Churn IS NOT DISTINCT FROM 'Yes' FROM customers
),
segments AS (
    SELECT segment, count(*) AS n, count(*) FILTER (lost) AS churned FROM combined GROUP BY segment
),
whole AS (
    SELECT n AS all_n, churned AS all_churned FROM segments WHERE len(segment) = 0
),
large AS (
    SELECT * FROM segments, whole WHERE len(segment) > 0 AND 100 * n >= all_n AND 2 * churned * all_n >= 3 * all_churned * n
),
around AS (
    SELECT segment, n, churned, unnest(list_transform(range(1, len(segment) + 1), lambda d: list_filter(segment, lambda x, i: i <> d))) AS outer_segment FROM large
),
lower_around AS (
    SELECT a.segment FROM around a JOIN segments s ON s.segment = a.outer_segment
    GROUP BY a.segment HAVING bool_and(a.churned * s.n > s.churned * a.n)
)
SELECT array_to_string(segment, ' & ') AS segment, CAST(len(segment) AS INTEGER) AS conditions, n AS customer_count, churned AS churned_count,
       (churned / n) / (all_churned / all_n) AS lift
FROM large SEMI JOIN lower_around USING (segment)
