"""Load test data generation, publishing and verification."""
