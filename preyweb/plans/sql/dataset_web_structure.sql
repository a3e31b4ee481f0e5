-- uses: feeding_records
WITH webs AS (
    SELECT dataset_name, count(DISTINCT (pred_name, prey_name)) AS n_links,
           list(DISTINCT pred_name) AS predators, list(DISTINCT prey_name) AS prey
    FROM feeding_records
    WHERE pred_name <> prey_name
    GROUP BY ALL
)
SELECT dataset_name, len(list_distinct(predators || prey)) AS n_taxa, n_links,
       n_links / (n_taxa * (n_taxa - 1)) AS connectance,
       n_taxa - len(predators) AS n_basal, n_taxa - len(prey) AS n_top
FROM webs
