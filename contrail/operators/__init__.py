"""Distributed building blocks the reports are made of."""
