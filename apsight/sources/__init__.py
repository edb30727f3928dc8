"""Readers and writers for dumps, the vendor registry and the census-block layer."""
