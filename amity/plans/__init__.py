"""The analyses: friendship graph, profiles, reviews, data quality, sketches."""
