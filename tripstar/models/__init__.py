"""Prediction and clustering models trained on trip data with Spark ML or plain aggregations."""
