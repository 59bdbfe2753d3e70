"""Readers and writers for the payment tables."""
