-- uses: matched_records
SELECT dataset_name,
       count(DISTINCT (prey_id, prey_name)) AS n_terms,
       count(DISTINCT (prey_id, prey_name)) FILTER (by_id) AS n_by_id,
       count(DISTINCT (prey_id, prey_name)) FILTER (NOT by_id) AS n_by_name,
       count(DISTINCT (prey_id, prey_name)) FILTER (by_id IS NULL) AS n_unmatched,
       count(*) AS n_records,
       count(by_id) / count(*) AS matched_share
FROM matched_records
GROUP BY ALL
