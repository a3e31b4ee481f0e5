-- The category matrix with one row per flag.
-- uses: prey_category_matrix
UNPIVOT (SELECT * EXCLUDE (Categories_total, Categories_matched) FROM prey_category_matrix)
ON COLUMNS(* EXCLUDE (id, name)) INTO NAME category VALUE flag
