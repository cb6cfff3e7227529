"""Pattern mining: market basket analysis and grouping of linked customer accounts."""
