"""Shared test utilities for building small inputs and comparing results."""
