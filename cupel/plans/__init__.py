"""Batch jobs that load, transform, publish and validate the warehouse tables."""
