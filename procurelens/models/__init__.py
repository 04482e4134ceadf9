"""Prediction, segmentation and anomaly detection models trained on the clean tables."""
