"""Tests for the reelrank library."""
