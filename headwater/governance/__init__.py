"""Analyses that combine lineage and configurations: controls, ownership and operations."""
