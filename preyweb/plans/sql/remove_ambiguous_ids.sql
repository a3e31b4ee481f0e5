-- uses: prey_hierarchy, ambiguous_ids
SELECT * FROM prey_hierarchy ANTI JOIN ambiguous_ids USING (prey_id)
