"""Predictive models, each trained only on data available at a cutoff time."""
