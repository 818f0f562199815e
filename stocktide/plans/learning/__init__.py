"""Spark ML models trained on order and shipment history.

Each model is trained on older rows, scores newer or held-out rows, and is saved together with its
predictions and evaluation metrics.
"""
