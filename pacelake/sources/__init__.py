"""Readers that parse API responses and account archives into typed rows."""
