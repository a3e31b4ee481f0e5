-- uses: matrix_cells
SELECT a.category AS category_a, b.category AS category_b,
       sum(a.flag)::BIGINT AS n_a, sum(b.flag)::BIGINT AS n_b,
       sum(a.flag * b.flag)::BIGINT AS n_both,
       n_both * count(*) / nullif(n_a * n_b, 0) AS lift
FROM matrix_cells a
JOIN matrix_cells b
  ON a.id IS NOT DISTINCT FROM b.id AND a.name IS NOT DISTINCT FROM b.name
 AND a.category < b.category
GROUP BY a.category, b.category
