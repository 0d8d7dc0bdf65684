"""Spark ML forecasting and segmentation models trained on the fact tables. Each is saved for later scoring."""
