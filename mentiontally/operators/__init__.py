"""Term list, taggers, counts, lookups, features and training."""
