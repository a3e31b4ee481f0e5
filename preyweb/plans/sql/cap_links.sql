-- uses: key_links
SELECT * FROM key_links WHERE place <= 125
