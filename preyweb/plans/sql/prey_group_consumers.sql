-- uses: predator_ranks
WITH sized AS (
    SELECT *,
           count(*) OVER (PARTITION BY rank_label, pred_id, pred_name) AS breadth,
           count(DISTINCT (pred_id, pred_name)) OVER (PARTITION BY rank_label) AS n_all
    FROM predator_ranks
)
SELECT rank_label, rank_name, count(*) AS n_fishes, count(*) FILTER (breadth = 1) AS n_specialists,
       count(*) / any_value(n_all) AS share, avg(breadth) AS mean_breadth
FROM sized
GROUP BY ALL
