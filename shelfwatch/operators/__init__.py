"""Reusable DataFrame operators for jobs and reports. None of them writes to a table."""
