"""DataFrame transformations, keyed so that a single run processes all agencies."""
