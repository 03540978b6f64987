"""DataFrame-to-DataFrame operators: cleaning, features, counts and reports."""
