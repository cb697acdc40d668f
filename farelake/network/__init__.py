"""Graphs derived from rides: stages linked by passenger flows, and accounts linked by payments."""
