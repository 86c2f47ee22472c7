"""Classification, segmentation and forecasting models. Evaluation uses out-of-time data."""
