"""Data quality: model data tests, the build gate and raw table audits."""
