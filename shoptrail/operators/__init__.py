"""Reusable DataFrame transformations, designed so that no skewed key overloads a task."""
