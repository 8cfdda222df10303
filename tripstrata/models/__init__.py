"""Fare, duration, tip and demand models trained on clean trips."""
