"""Data subject rights, PII leak checks, and data releases for analysts and third parties."""
