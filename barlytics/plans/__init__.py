"""End-to-end pipelines composed from operators. Writing the output is left to jobs."""
