"""End-to-end jobs: each wires the operators over a folder of landed tables."""
