WITH RECURSIVE ties AS (
    SELECT provided_id AS a, resolved_id AS b FROM taxon_map
    UNION
    SELECT resolved_id, provided_id FROM taxon_map
), reach(taxon_id, other) AS (
    SELECT a, a FROM ties WHERE a <> ''
    UNION
    SELECT taxon_id, b FROM reach JOIN ties ON other = a WHERE b <> ''
)
SELECT taxon_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
