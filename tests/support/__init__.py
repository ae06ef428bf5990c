"""Shared test utilities: input builders, comparison helpers and reference implementations."""
