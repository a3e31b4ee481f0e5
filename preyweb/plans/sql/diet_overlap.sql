-- uses: diet_pairs
SELECT * EXCLUDE n_shorter FROM diet_pairs WHERE n_shorter >= 5 AND jaccard >= 0.5
