"""End-to-end dataflows composed from sources and operators."""
