"""Free-text task statuses. Only the values below are recognized, and matching is case- and whitespace-sensitive."""

from __future__ import annotations

# Statuses logged by an import, in task lifecycle order.
PREPARING = "pre import steps"
LOADING = "import raw data"
STAGED = "pre import procedures completed"
COMPLETED = "completed"
ERROR = "error"


def is_error(status: str = "status") -> str:
    return f"coalesce(startswith({status}, '{ERROR}'), false)"


def is_active(status: str = "status") -> str:
    """Check whether a task has neither completed nor failed. A null status counts as active."""
    return f"NOT ({status} <=> '{COMPLETED}' OR {is_error(status)})"


def error_or_status(reason: str, status: str) -> str:
    """Build an error status from the SQL expression ``reason``, falling back to ``status`` when it is null."""
    return f"coalesce(concat('{ERROR}: ', {reason}), '{status}')"
