"""Column expressions that are independent of the session time zone and never fail on malformed strings."""
