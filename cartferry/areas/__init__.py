"""The delivery area hierarchy, stored both as an adjacency list (parent links) and as nested-set bounds."""
