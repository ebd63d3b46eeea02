"""Column expressions shared by the reports: exact rates, both rounding rules, bands."""
