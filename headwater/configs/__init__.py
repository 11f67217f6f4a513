"""Crawl, validate, export, compare and summarise pipeline configurations."""
