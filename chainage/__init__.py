"""Road-network survey analytics on Apache Spark: condition, inventory, traffic and deflection."""

__version__ = "0.1.0"
