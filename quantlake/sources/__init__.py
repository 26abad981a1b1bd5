"""Readers, writers and catalog registration for the lake."""
