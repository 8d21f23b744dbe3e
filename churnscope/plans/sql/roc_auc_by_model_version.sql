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
           count(*) OVER (PARTITION BY customerID, model_version) AS n_scores,
           row_number() OVER (PARTITION BY customerID, model_version ORDER BY scored_at DESC, usable DESC, value DESC NULLS LAST, (raw IS NULL) ASC) AS rn
    FROM churn_scores 
),
latest AS (
    SELECT * FROM ranked_scores WHERE rn = 1
),
scored AS (
    SELECT l.model_version, CAST((c.Churn IS NOT DISTINCT FROM 'Yes') AS INTEGER) AS label, l.value AS p
    FROM latest l JOIN customers c ON l.customerID = c.customerID
    WHERE l.value IS NOT NULL
),
per_score AS (
    SELECT model_version, p, CAST(count(CASE WHEN label = 1 THEN 1 END) AS BIGINT) AS pos,
           CAST(count(CASE WHEN label = 0 THEN 1 END) AS BIGINT) AS neg
    FROM scored GROUP BY model_version, p
),
below AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM per_score
),
auc AS (
    SELECT model_version, CAST(sum(pos * (2 * neg_below + neg)) AS BIGINT) AS u2,
           CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg
    FROM below GROUP BY model_version
)
SELECT model_version, n_pos + n_neg AS n_rows, n_pos AS n_positive, CASE WHEN n_pos > 0 AND n_neg > 0 THEN CAST(u2 AS DOUBLE) / (2.0::DOUBLE * CAST(n_pos AS DOUBLE) * CAST(n_neg AS DOUBLE)) END AS roc_auc FROM auc
