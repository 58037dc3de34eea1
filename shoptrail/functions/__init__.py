"""Shared column expressions that keep business definitions consistent across jobs."""
