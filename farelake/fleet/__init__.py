"""Fleet operations reports: bus utilisation, occupancy and service performance."""
