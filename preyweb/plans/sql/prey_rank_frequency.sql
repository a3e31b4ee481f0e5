-- uses: apply_aliases
SELECT *,
       row_number() OVER (
           PARTITION BY rank_label ORDER BY n DESC, prey_name DESC NULLS LAST, rank_name DESC
       ) AS line_no
FROM (SELECT rank_label, prey_name, rank_name, count(*) AS n FROM apply_aliases GROUP BY ALL)
