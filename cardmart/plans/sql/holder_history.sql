-- uses: hh
SELECT * FROM hh
