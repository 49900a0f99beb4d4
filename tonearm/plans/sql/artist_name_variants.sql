-- Present artist ids with two or more distinct non-empty artist names.
SELECT artist_id, count(DISTINCT artist_name) AS n_names,
       list_sort(list(DISTINCT artist_name)) AS names
FROM song_info WHERE artist_id <> '' AND artist_name <> ''
GROUP BY artist_id
HAVING count(DISTINCT artist_name) >= 2
