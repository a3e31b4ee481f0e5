-- The distinct links between different names.
-- uses: feeding_records
SELECT DISTINCT pred_name, prey_name FROM feeding_records WHERE pred_name <> prey_name
