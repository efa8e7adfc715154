"""Batch jobs that move data between stored tables."""
