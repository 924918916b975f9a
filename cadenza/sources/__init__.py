"""Readers for the raw inputs: tables, JSON song and log files, CSV exports, staged loads."""
