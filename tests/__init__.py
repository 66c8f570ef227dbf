"""Tests for tallymesh."""
