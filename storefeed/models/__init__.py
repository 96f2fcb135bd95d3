"""Reproducible forecasting and estimation models trained on the fact tables."""
