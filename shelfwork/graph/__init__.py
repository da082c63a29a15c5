"""Connectivity, centrality and path analysis of the similar-product graph."""
