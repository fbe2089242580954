"""Reusable DataFrame -> DataFrame building blocks: validation, versions, joins, runs, graphs."""
