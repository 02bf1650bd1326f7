"""Models that impute missing values in the marts or predict future outcomes."""
