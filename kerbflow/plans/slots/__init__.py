"""Slot usage analytics: stays, turnover, utilisation and occupancy forecasts."""
