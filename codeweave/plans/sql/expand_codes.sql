SELECT root, root AS cie10_code FROM root_codes
UNION SELECT root, subtype FROM subtype_pairs
UNION SELECT root, related FROM related_pairs
UNION SELECT r.root, s.subtype FROM related_pairs r JOIN subtype_pairs s ON s.root = r.related
