-- uses: ranked_edges
SELECT * FROM ranked_edges WHERE rank_label <> 'family'
