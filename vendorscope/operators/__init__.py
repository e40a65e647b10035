"""Reusable distributed operators: de-duplication, quantiles, profiles, tests."""
