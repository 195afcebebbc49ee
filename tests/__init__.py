"""Tests for the fieldbook library."""
