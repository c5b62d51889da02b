"""Traffic, product and audience reports over the stored history."""
