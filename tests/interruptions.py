"""Fault injection for simulating a crash partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

INTERRUPT_MESSAGE = "stopped on purpose"


@contextmanager
def stopping(target: object, function_name: str, after: bool = False) -> Iterator[None]:
    """Patch ``function_name`` to raise, and assert that the enclosed job fails with that error.

    If ``after`` is true, the original function runs before the error is raised.
    """
    original = getattr(target, function_name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INTERRUPT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, function_name, inject_failure)
        with pytest.raises(Exception, match=INTERRUPT_MESSAGE):
            yield
