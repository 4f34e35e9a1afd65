"""Fit and evaluate scalers and fatigue models on the whole population."""
