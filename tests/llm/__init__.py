"""Tests for the corpus preprocessing operators."""
