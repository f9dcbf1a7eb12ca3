-- uses: br
SELECT * FROM br
