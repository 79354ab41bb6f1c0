"""Validation and maintenance of the sensor-to-zone mapping."""
