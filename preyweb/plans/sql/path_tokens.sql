-- uses: taxa
SELECT DISTINCT taxon_id, depth::INT AS depth,
       names[depth] AS ancestor_name, ids[depth] AS ancestor_id, labels[depth] AS ancestor_rank
FROM (
    SELECT *, unnest(range(1, greatest(len(names), len(ids), len(labels)) + 1)) AS depth FROM taxa
)
WHERE coalesce(names[depth], ids[depth], labels[depth]) IS NOT NULL
