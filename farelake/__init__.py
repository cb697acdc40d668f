"""A Spark warehouse for bus ticketing data: loads, marts, audits, live tables and models."""
