"""Readers for the fleet's feeds: landed tables, raw service responses, role files and live databases."""
