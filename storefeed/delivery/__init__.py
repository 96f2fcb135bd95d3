"""Chunk uploads to the partner, daily run orchestration, and delivery history reports."""
