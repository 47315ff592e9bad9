"""Readers and writers for exports, CSV, the bronze layer, versioned tables and databases."""
