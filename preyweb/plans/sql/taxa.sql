-- The distinct cache rows with an id, and their lineages as lists of trimmed tokens.
WITH cleaned AS (SELECT DISTINCT nullif(COLUMNS(*), '') FROM taxon_cache WHERE taxon_id <> '')
SELECT *,
       [nullif(regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
        FOR t IN string_split(path_names, '|')] AS names,
       [nullif(regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
        FOR t IN string_split(path_ids, '|')] AS ids,
       [nullif(regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
        FOR t IN string_split(path_ranks, '|')] AS labels
FROM cleaned
