"""Suppression of expected maintenance alerts, and reporting on the alerts that were not muted."""
