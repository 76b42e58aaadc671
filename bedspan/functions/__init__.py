"""Column expressions for the domain rules shared by batch and streaming jobs."""
