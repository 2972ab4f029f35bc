"""Test suite for revtide."""
