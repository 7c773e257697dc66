"""Model training jobs for text: segmentation, word scoring, topic clustering and forecasting."""
