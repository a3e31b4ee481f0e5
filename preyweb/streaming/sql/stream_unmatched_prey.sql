-- uses: matched_records
SELECT prey_id, prey_name, count(*) AS n_records,
       min(indexed_at) AS first_indexed, max(indexed_at) AS last_indexed
FROM matched_records
WHERE by_id IS NULL
GROUP BY ALL
