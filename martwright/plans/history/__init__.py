"""Deal change history, reconstructed from all extracted versions."""
