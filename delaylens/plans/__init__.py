"""End-to-end plans: one job per report or model step, and the two whole-pipeline runs."""
