"""DataFrame operators: cleaning, labelling, anomaly flags, reports, views and derivations."""
