"""Readers for the household tables: readings, messages, event logs, points."""
