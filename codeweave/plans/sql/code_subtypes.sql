SELECT root, subtype FROM subtype_pairs
