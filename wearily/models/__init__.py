"""Specification, loading, saving and inference for fitted scalers and models."""
