-- Every lookup key of the term map with each of its links that the cache holds, numbered.
WITH keyed AS (
    SELECT 'id' AS key_kind, provided_id AS key_text, resolved_id FROM taxon_map
    UNION
    SELECT 'name', provided_name, resolved_id FROM taxon_map
)
SELECT *, row_number() OVER (PARTITION BY key_kind, key_text ORDER BY resolved_id)::INT AS place
FROM keyed
WHERE key_text <> '' AND resolved_id IN (SELECT taxon_id FROM taxon_cache WHERE taxon_id <> '')
