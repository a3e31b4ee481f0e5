-- uses: forward_edges, inverse_edges
SELECT * FROM forward_edges UNION ALL SELECT * FROM inverse_edges
