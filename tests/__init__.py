"""Tests for the accountwatch library."""
