"""Brute-force reference implementations of the document parsing jobs, built on standard library parsers.

Each function named after a job takes the data directory and produces that job's expected rows.
"""
