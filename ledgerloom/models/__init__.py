"""Models trained on postings: forecasting, segmentation, side classification, anomaly detection."""
