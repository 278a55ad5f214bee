"""Scoring, segmentation and forecasting models built on Spark ML and DataFrame aggregations."""
