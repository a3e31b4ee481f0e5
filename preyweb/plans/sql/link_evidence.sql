-- uses: feeding_records
SELECT pred_name, prey_name, count(*) AS n_records,
       count(DISTINCT dataset_name) AS n_datasets,
       count(DISTINCT nullif(citation, '')) AS n_citations,
       count(DISTINCT is_inverse) = 2 AS both_directions,
       min(observed_at) AS first_observed, max(observed_at) AS last_observed
FROM feeding_records
GROUP BY ALL
