"""Helpers that build small catalogs and compare results."""
