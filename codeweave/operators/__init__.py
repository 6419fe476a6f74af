"""DataFrame -> DataFrame operators, grouped by the kind of source they work on."""
