-- The feeding records with whether their prey matched by id; null if it did not match at all.
-- uses: oriented_records, term_ids
SELECT oriented_records.*, by_id
FROM oriented_records
LEFT JOIN (SELECT DISTINCT term_id, term_name, by_id FROM term_ids)
  ON prey_id IS NOT DISTINCT FROM term_id AND prey_name IS NOT DISTINCT FROM term_name
