-- Every link with its number of records.
-- uses: feeding_records
SELECT pred_name, prey_name, count(*) AS n_records FROM feeding_records GROUP BY ALL
