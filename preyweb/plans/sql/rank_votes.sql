-- uses: voting_rows
SELECT *,
       row_number() OVER (
           PARTITION BY rank_label, prey_id, prey_name ORDER BY n_votes DESC, rank_name
       ) = 1 AS won
FROM (
    SELECT rank_label, prey_id, prey_name, rank_name, count(*) AS n_votes
    FROM voting_rows
    GROUP BY ALL
)
