"""Batch jobs that run a plan and publish its results. Interrupted jobs are safe to rerun."""
