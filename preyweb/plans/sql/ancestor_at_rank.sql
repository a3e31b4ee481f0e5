-- uses: taxa
SELECT taxon_id, taxon_name, rank_label,
       ids[list_position(labels, rank_label)] AS rank_id,
       names[list_position(labels, rank_label)] AS rank_name
FROM (SELECT *, unnest(['order', 'class']) AS rank_label FROM taxa)
