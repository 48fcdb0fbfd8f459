"""DataFrame-to-DataFrame operators, grouped by the relation they work on."""
