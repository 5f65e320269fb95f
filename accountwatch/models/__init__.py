"""Fitting, storing and applying risk models."""
