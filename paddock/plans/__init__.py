"""The analyses behind the dashboard, one module per area. Each takes an ``Archive``."""
