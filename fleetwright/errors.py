"""Exceptions that signal the calling workflow to abort."""


class CheckFailed(Exception):
    """Raised when a gate or verification fails and maintenance must not proceed."""
