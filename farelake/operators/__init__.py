"""Skew-resistant DataFrame operators that Spark lacks. A hot key is never processed by a single task."""
