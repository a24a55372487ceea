"""Database roles: parse role request files, record roles and plan their grants."""
