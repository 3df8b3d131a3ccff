"""Batch entry points. Each reads its sources, runs a plan and writes the result. All are safe to rerun."""
