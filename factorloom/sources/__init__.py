"""Readers for the input tables and writers for the intermediate tables passed between stages."""
