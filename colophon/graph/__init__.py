"""The co-author graph, in which an edge connects two authors who share a paper."""
