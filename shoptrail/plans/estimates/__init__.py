"""Approximate reports that run in bounded memory."""
