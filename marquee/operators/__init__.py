"""Operators the catalogue jobs are built from, expressed as DataFrame plans."""
