"""DataFrame operators: abuse lists, cleaning, star schema, reports and measures."""
