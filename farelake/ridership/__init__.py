"""Ridership reports for planners: demand by time and location, and ride frequency."""
