-- uses: flagged_prey, ambiguous_ids, taxa
WITH studied AS (
    SELECT pred_id AS source_id, category, max(flag) AS eats
    FROM (
        UNPIVOT (
            SELECT * EXCLUDE (prey_id, prey_path, id, name, Categories_matched)
            FROM flagged_prey ANTI JOIN ambiguous_ids USING (prey_id)
        ) ON COLUMNS(* EXCLUDE pred_id) INTO NAME category VALUE flag
    )
    GROUP BY ALL
), circles AS (
    SELECT taxon_id, basis, width,
           min(if(width = 0, taxon_id, names[list_position(labels, basis)])) AS ancestor
    FROM taxa,
         (VALUES ('observed', 0), ('genus', 1), ('family', 2), ('order', 3)) AS t(basis, width)
    WHERE starts_with(taxon_id, 'FBC:FB:SpecCode:')
    GROUP BY ALL
), closest AS (
    SELECT own.taxon_id, category, basis, count(*) AS n_sources, avg(eats) AS share
    FROM circles AS own
    JOIN circles AS kin USING (basis, width, ancestor)
    JOIN studied ON kin.taxon_id = source_id
    GROUP BY own.taxon_id, category, basis, width
    QUALIFY width = min(width) OVER (PARTITION BY own.taxon_id)
), cells AS (
    FROM (SELECT DISTINCT taxon_id FROM circles), (SELECT DISTINCT category FROM studied)
)
SELECT taxon_id, category, coalesce(basis, 'none') AS basis, coalesce(n_sources, 0) AS n_sources,
       share
FROM cells LEFT JOIN closest USING (taxon_id, category)
