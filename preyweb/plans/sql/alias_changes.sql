-- Per rank, a map from each value that the aliases change to what they make of it.
-- uses: alias_side_effects
SELECT rank_label, map(list(old_value), list(new_value)) AS changed
FROM (SELECT DISTINCT rank_label, old_value, new_value FROM alias_side_effects)
GROUP BY ALL
