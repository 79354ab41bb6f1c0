"""Occupancy analytics for sensor-equipped car parks, on Spark."""

__version__ = "0.1.0"
