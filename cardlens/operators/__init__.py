"""DataFrame-to-DataFrame operators: purchases, campaigns, bands, ranking, text, models."""
