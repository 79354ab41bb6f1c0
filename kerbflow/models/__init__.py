"""Spark MLlib models trained on sensor messages and car park history."""
