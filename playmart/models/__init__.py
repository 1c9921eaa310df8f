"""Models trained on listening history: preferences, segmentation, propensity and forecasting."""
