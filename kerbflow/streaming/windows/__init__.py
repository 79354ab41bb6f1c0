"""Windows, sessions and joins over the lanes, using Spark's built-in streaming state."""
