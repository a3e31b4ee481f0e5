-- uses: apply_aliases
SELECT * FROM apply_aliases WHERE rank_id IS NOT NULL
