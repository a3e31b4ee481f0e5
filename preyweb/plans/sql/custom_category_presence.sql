-- uses: remove_ambiguous_ids, taxa
WITH rules AS (
    SELECT rule_id, rule_set, category,
           list_distinct(coalesce(includes, [])) AS includes,
           list_distinct(coalesce(excludes, [])) AS excludes
    FROM category_rules
), matches AS (
    SELECT DISTINCT path_names AS prey_path, rule_id, rule_set, category
    FROM taxa
    JOIN rules ON if(len(includes) + len(excludes) = 0,
                     list_contains(names, category),
                     list_has_any(names, includes) AND NOT list_has_any(names, excludes))
)
SELECT pred_id, pred_name, rule_id, rule_set, category, count(DISTINCT prey_id) AS n_prey
FROM remove_ambiguous_ids JOIN matches USING (prey_path)
GROUP BY ALL
