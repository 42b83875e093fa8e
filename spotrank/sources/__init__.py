"""Readers and writers for the formats the service exchanges: CSV, zip archives and JSON pages."""
