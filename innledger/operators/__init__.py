"""Reusable DataFrame -> DataFrame operators; they know nothing about the feeds."""
