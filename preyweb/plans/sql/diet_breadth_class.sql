-- uses: diet_breadth
SELECT * EXCLUDE rank_label FROM diet_breadth WHERE rank_label = 'class'
