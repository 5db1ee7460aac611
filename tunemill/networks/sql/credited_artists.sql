SELECT DISTINCT line_no, popularity, artist
FROM (SELECT line_no, popularity, unnest(pieces) AS artist FROM {{catalogue_credits}})
WHERE artist <> ''
