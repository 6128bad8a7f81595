"""Catalog registration, reader roles, data dictionary rules and SQL access for analysts."""
