-- Every value in the diet rows, with what its rank's aliases make of it.
-- uses: remove_homonyms
WITH diet_values AS (
    UNPIVOT remove_homonyms ON COLUMNS(* EXCLUDE rank_label) INTO NAME column_name VALUE old_value
), aliases(rank_label, rules) AS (
    VALUES ('class', ['Actinopteri Actinopterygii']),
           ('order', ['Anthoathecatae Anthoathecata', 'Bdelloidea Bdelloida',
                      'Golfingiida Golfingiiformes', 'Lucinida Lucinoida', 'Mysidacea Mysida',
                      'Nuculanida Nuculida', 'Nuculanoida Nuculoida', 'Nuculida Nuculoida',
                      'Thalassionematales Thalassiosirales', 'Thalassiophysales Thalassiosirales',
                      'Venerida Veneroida', 'Verongiida Verongida'])
)
SELECT rank_label, column_name, old_value,
       list_reduce(
           list_prepend(old_value, rules),
           lambda text, rule: replace(text, split_part(rule, ' ', 1), split_part(rule, ' ', 2))
       ) AS new_value,
       n_rows
FROM (SELECT *, count(*) AS n_rows FROM diet_values GROUP BY ALL) JOIN aliases USING (rank_label)
