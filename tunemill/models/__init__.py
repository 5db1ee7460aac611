"""Prediction and clustering models trained on the catalogue and event logs."""
