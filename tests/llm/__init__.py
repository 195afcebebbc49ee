"""Tests for the corpus tools."""
