"""Tests for the corpus operators. All texts, insults, URLs and corrupt archives are synthetic."""
