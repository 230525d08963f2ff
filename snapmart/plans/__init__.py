"""Composed jobs: the vehicle-register warehouse, its reports, history analyses and checks."""
