-- uses: rank_votes
WITH contests AS (
    SELECT *,
           max(if(won, rank_name, NULL)) OVER prey AS winning_name,
           count(*) OVER name AS n_contests,
           bool_or(won) OVER name AS ever_wins
    FROM rank_votes
    WINDOW prey AS (PARTITION BY rank_label, prey_id, prey_name),
           name AS (PARTITION BY rank_label, rank_name)
)
SELECT rank_label, rank_name AS losing_name, winning_name, count(*) AS n_prey,
       count(*) / any_value(n_contests) AS share, NOT any_value(ever_wins) AS never_wins
FROM contests
WHERE NOT won
GROUP BY ALL
