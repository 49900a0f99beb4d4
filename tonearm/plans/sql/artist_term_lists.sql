-- Each present artist's distinct non-empty terms in ascending binary order.
SELECT artist_id, list_sort(list(DISTINCT term)) AS terms
FROM artist_terms WHERE artist_id <> '' AND term <> ''
GROUP BY artist_id
