-- needs: silver_tables, gold_tables
, labelled AS (
    SELECT row_number() OVER () AS id, customer_key, guest_state, CAST(NOT renewal_in_subsequent_season AS INT) AS churned
    FROM gold_features WHERE renewal_in_subsequent_season IS NOT NULL
),
pairs AS (
    SELECT id, churned, 'guest_state' AS attribute, guest_state AS value FROM labelled
    UNION
    SELECT id, churned, 'resort', resort FROM labelled JOIN silver_visits USING (customer_key) JOIN silver_resorts USING (resort_key)
    UNION
    SELECT id, churned, 'product', purchase_product FROM labelled JOIN silver_transactions USING (customer_key)
),
shares AS (SELECT *, avg(churned) OVER (PARTITION BY attribute, value) AS share FROM pairs),
spread AS (
    SELECT attribute, CASE WHEN var_pop(churned) > 0 THEN sqrt(var_pop(share) / var_pop(churned)) ELSE 0 END AS association
    FROM shares GROUP BY attribute
)
SELECT attribute, value, count(*) AS customers, CAST(sum(churned) AS BIGINT) AS churners, avg(churned) AS churn_share,
       any_value(association) AS association, any_value(association) > 0.9 AS leaks
FROM pairs JOIN spread USING (attribute) GROUP BY attribute, value
