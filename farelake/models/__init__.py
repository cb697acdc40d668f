"""Forecasting, prediction, segmentation and anomaly detection models, trained and scored on Spark.

Each `train` function saves its model to a path that must not already exist; `score` loads it from that path alone.
"""
