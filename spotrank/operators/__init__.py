"""DataFrame-to-DataFrame operators of the recommendation and search service."""
