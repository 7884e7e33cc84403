"""Read-only audit and analysis reports. DataFrame parameters are named after their source tables."""
