"""Output sinks: tables that support partial updates, and exports."""
