"""Multi-step jobs that modify a warehouse: loading, publishing and maintenance."""
