"""Readers and writers: feed tables, CSV drops and exports, the zone seed, published tables."""
