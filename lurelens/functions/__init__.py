"""Column builders and the small per-document helpers run inside Arrow UDFs."""
