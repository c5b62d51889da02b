"""Visitor journey analysis: visits, sessions, paths, funnels and channel attribution."""
