WITH updates AS (
    SELECT update_id, any_value(customerID) AS customerID, any_value(op) AS op,
           any_value(changed_at) AS changed_at, any_value(ingested_at) AS ingested_at, count(*) AS copies
    FROM subscriber_updates GROUP BY update_id
),
flagged AS (
    SELECT *,
           epoch_us(ingested_at) - epoch_us(changed_at) > CAST(86400000000 AS BIGINT) AS late,
           coalesce(max(epoch_us(changed_at)) OVER (PARTITION BY customerID ORDER BY epoch_us(ingested_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > epoch_us(changed_at), false) AS ooo
    FROM updates
),
per_customer AS (
    SELECT customerID, count(*) AS n FROM updates GROUP BY customerID
)
SELECT CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_updates,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(CASE WHEN late THEN 1 END) AS BIGINT) AS late_updates,
       CAST(count(CASE WHEN ooo THEN 1 END) AS BIGINT) AS out_of_order_updates,
       CAST(count(CASE WHEN op = 'delete' THEN 1 END) AS BIGINT) AS deletes,
       (SELECT count(*) FROM per_customer) AS customers,
       CAST((SELECT max(n) FROM per_customer) AS DOUBLE) / count(*) AS top_customer_share
FROM flagged
