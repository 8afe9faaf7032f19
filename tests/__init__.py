"""Tests for stationml."""
