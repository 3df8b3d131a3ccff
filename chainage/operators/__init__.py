"""Skew-resistant DataFrame operators that Spark lacks. A very large route is never processed by a single task."""
