"""Batch jobs that write to an output directory. Each is safe to rerun, even if interrupted."""
