"""Batch jobs that load, build, publish and export the warehouse."""
