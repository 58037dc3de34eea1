"""Data sources: the event topic and the monthly CSV exports."""
