"""A validated star-schema data warehouse and analytics reports for a subscription game."""

__version__ = "0.1.0"
