"""Maintenance plan tables. Rows describe the actions to take; this package does not execute them."""
