"""The standard sales reports and the audit reports on load runs."""
