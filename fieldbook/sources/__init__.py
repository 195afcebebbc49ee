"""Read inputs with explicit schemas and write results atomically."""
