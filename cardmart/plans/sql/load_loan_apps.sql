-- uses: la
SELECT * FROM la
