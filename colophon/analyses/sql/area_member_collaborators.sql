SELECT author, decade, area, n_collaborators
FROM area_members JOIN collaborator_counts USING (author, decade)
