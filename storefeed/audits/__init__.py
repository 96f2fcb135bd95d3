"""Audits of rows that the extracts drop, duplicate or merge, with suggested fixes."""
