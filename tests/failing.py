"""Fault injection for failing a job at a specific step."""

from unittest.mock import patch


class PowerCut(Exception):
    """Raised to simulate an application crash."""


def inject_failure(target: object, method_name: str, after_the_work: bool = False):
    """Return a patch context in which the method raises `PowerCut` before or after it runs."""
    original_method = getattr(target, method_name)

    def failing_method(*args, **kwargs):
        if after_the_work:
            original_method(*args, **kwargs)
        raise PowerCut

    return patch.object(target, method_name, failing_method)
