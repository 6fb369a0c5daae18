SELECT author, decade, n_collaborators FROM collaborator_counts
