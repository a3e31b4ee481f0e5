-- The feeding records that name both sides.
-- uses: oriented_records
SELECT * FROM oriented_records WHERE pred_name IS NOT NULL AND prey_name IS NOT NULL
