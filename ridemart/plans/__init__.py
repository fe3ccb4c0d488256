"""The jobs as DataFrame plans: dimensions, facts, reports, validation, change feeds, analytics and models."""
