"""Feature preparation: parameters are fitted on training data, frozen, and then applied to any table."""
