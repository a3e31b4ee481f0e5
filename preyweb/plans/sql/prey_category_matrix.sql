-- uses: flagged_prey, ambiguous_ids
WITH flags AS (
    SELECT * EXCLUDE (pred_id, prey_id, prey_path, Categories_matched)
    FROM flagged_prey ANTI JOIN ambiguous_ids USING (prey_id)
), diets AS (
    SELECT id, name, max(COLUMNS(* EXCLUDE (id, name))) FROM flags GROUP BY id, name
)
SELECT *, 29 AS Categories_total,
       list_sum([*COLUMNS(* EXCLUDE (id, name))])::INT AS Categories_matched
FROM diets
