"""Events and alerts from the live lane. Batches are expected to follow arrival order."""
