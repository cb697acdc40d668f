"""Finance reports: revenue statements, fare assurance and payment health."""
