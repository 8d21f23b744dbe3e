WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
single_version AS (
    SELECT customerID FROM versions GROUP BY customerID HAVING count(*) = 1
),
customers AS (
    SELECT * FROM versions WHERE customerID IN (SELECT customerID FROM single_version)
),
ranked_scores AS (
    SELECT customerID, model_version, churn_probability AS raw, scored_at,
           (churn_probability IS NOT NULL AND NOT isnan(churn_probability)) AS usable,
           CASE WHEN churn_probability IS NOT NULL AND NOT isnan(churn_probability) THEN churn_probability END AS value,
           count(*) OVER (PARTITION BY customerID) AS n_scores,
           row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, usable DESC, value DESC NULLS LAST, (raw IS NULL) ASC) AS rn
    FROM churn_scores WHERE model_version = 'rf_2026_06'
),
latest AS (
    SELECT * FROM ranked_scores WHERE rn = 1
),
scored AS (
    SELECT c.customerID, CAST((c.Churn IS NOT DISTINCT FROM 'Yes') AS INTEGER) AS label, l.value AS p
    FROM customers c JOIN latest l ON c.customerID = l.customerID
    WHERE l.value IS NOT NULL
),
counts AS (
    SELECT CAST(count(CASE WHEN label = 0 AND p <= 0.5::DOUBLE THEN 1 END) AS BIGINT) AS tn,
           CAST(count(CASE WHEN label = 0 AND p > 0.5::DOUBLE THEN 1 END) AS BIGINT) AS fp,
           CAST(count(CASE WHEN label = 1 AND p <= 0.5::DOUBLE THEN 1 END) AS BIGINT) AS fn,
           CAST(count(CASE WHEN label = 1 AND p > 0.5::DOUBLE THEN 1 END) AS BIGINT) AS tp
    FROM scored
),
pr AS (
    SELECT CASE WHEN (tn + fn) > 0 THEN CAST(tn AS DOUBLE) / CAST(tn + fn AS DOUBLE) ELSE 0.0 END AS p0, CASE WHEN (tn + fp) > 0 THEN CAST(tn AS DOUBLE) / CAST(tn + fp AS DOUBLE) ELSE 0.0 END AS r0,
           CASE WHEN (tp + fp) > 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) ELSE 0.0 END AS p1, CASE WHEN (tp + fn) > 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) ELSE 0.0 END AS r1
    FROM counts
)
SELECT 'no_churn' AS class, round_even((p0) * 1000.0, 0) / 1000.0 AS precision, round_even((r0) * 1000.0, 0) / 1000.0 AS recall,
       round_even((CASE WHEN p0 + r0 > 0 THEN 2.0::DOUBLE * p0 * r0 / (p0 + r0) ELSE 0.0 END) * 1000.0, 0) / 1000.0 AS f1 FROM pr
UNION ALL
SELECT 'churn', round_even((p1) * 1000.0, 0) / 1000.0, round_even((r1) * 1000.0, 0) / 1000.0,
       round_even((CASE WHEN p1 + r1 > 0 THEN 2.0::DOUBLE * p1 * r1 / (p1 + r1) ELSE 0.0 END) * 1000.0, 0) / 1000.0 FROM pr
