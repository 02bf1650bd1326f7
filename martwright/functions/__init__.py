"""Column expressions built from Spark functions, independent of the session time zone and ANSI mode."""
