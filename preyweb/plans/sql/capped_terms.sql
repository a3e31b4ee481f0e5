-- uses: key_links
SELECT key_kind, key_text, count(*) AS n_links, count(*) - 125 AS n_dropped,
       any_value(resolved_id) FILTER (place = 125) AS last_kept_id
FROM key_links
GROUP BY ALL
HAVING count(*) > 125
