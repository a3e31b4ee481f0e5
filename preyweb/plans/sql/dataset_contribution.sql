-- uses: feeding_records
WITH held AS (
    SELECT *,
           count(*) OVER (PARTITION BY pred_name, prey_name) = 1 AS sole_link,
           count(DISTINCT dataset_name) OVER (PARTITION BY pred_name) = 1 AS sole_predator
    FROM (SELECT DISTINCT dataset_name, pred_name, prey_name FROM feeding_records)
)
SELECT dataset_name, count(*) AS n_links, count(*) FILTER (sole_link) AS n_sole_links,
       count(DISTINCT pred_name) AS n_predators,
       count(DISTINCT pred_name) FILTER (sole_predator) AS n_sole_predators
FROM held
GROUP BY ALL
