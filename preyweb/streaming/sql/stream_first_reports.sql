-- uses: feeding_records
SELECT pred_name, prey_name, record_id, dataset_name, indexed_at
FROM feeding_records
QUALIFY row_number() OVER (PARTITION BY pred_name, prey_name ORDER BY indexed_at, record_id) = 1
