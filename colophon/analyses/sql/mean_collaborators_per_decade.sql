SELECT decade, avg(n_collaborators) AS avg_collaborators FROM collaborator_counts GROUP BY decade
