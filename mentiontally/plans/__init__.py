"""Whole batch jobs, one function per named query."""
