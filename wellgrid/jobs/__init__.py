"""Batch jobs that write results and reports to an output folder."""
