"""Test suite for holdfast."""
