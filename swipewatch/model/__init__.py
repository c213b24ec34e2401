"""Fitting, tuning, saving and comparing fraud models."""
