"""Forecasts, fitted models and plans built from valid trips."""
