SELECT root, related FROM related_pairs
