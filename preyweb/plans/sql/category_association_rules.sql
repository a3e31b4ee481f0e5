-- uses: prey_category_matrix, matrix_cells
WITH RECURSIVE eaten AS (
    SELECT dense_rank() OVER (ORDER BY id, name) AS diet, category FROM matrix_cells WHERE flag = 1
), subsets(diet, names) AS (
    SELECT diet, [category] FROM eaten
    UNION ALL
    SELECT diet, list_append(names, category)
    FROM subsets JOIN eaten USING (diet)
    WHERE category > names[-1] AND len(names) < 4
), counts AS (
    SELECT names, count(*) AS n, (SELECT count(*) FROM prey_category_matrix) AS n_all
    FROM subsets
    GROUP BY names
), rules AS (
    SELECT n, n_all, consequent, [name FOR name IN names IF name <> consequent] AS premise
    FROM (SELECT *, unnest(names) AS consequent FROM counts WHERE n * 10 >= n_all)
)
SELECT array_to_string(premise, '|') AS antecedent, consequent, r.n AS n_diets,
       r.n / p.n AS confidence, (r.n / p.n) / (c.n / r.n_all) AS lift
FROM rules r JOIN counts p ON p.names = premise JOIN counts c ON c.names = [consequent]
WHERE r.n * 10 >= p.n * 6
