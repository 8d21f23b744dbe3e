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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:folds:' || customerID), customerID) AS rnk,
           count(*) OVER (PARTITION BY label) AS stratum
    FROM scored
),
folded AS (
    SELECT CAST((rnk - 1) % 5 AS INTEGER) AS fold, label, p FROM ranked
),
per_score AS (
    SELECT fold, p, CAST(count(CASE WHEN label = 1 THEN 1 END) AS BIGINT) AS pos,
           CAST(count(CASE WHEN label = 0 THEN 1 END) AS BIGINT) AS neg
    FROM folded GROUP BY fold, p
),
below AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY fold ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM per_score
),
auc AS (
    SELECT fold, CAST(sum(pos * (2 * neg_below + neg)) AS BIGINT) AS u2,
           CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg
    FROM below GROUP BY fold
)
SELECT fold, n_pos + n_neg AS n_rows, n_pos AS n_positive,
       round_even((CASE WHEN n_pos > 0 AND n_neg > 0 THEN CAST(u2 AS DOUBLE) / (2.0::DOUBLE * CAST(n_pos AS DOUBLE) * CAST(n_neg AS DOUBLE)) END) * 10000.0, 0) / 10000.0 AS roc_auc
FROM auc ORDER BY fold
