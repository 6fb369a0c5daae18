SELECT decade, area, avg(n_collaborators) AS avg_collaborators
FROM area_members JOIN collaborator_counts USING (author, decade)
GROUP BY decade, area
ORDER BY decade, area
LIMIT 22
