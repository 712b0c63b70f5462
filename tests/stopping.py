"""Fault injection helpers for simulating a crash at a specific step of a job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    """Raised instead of running the patched method to simulate a crash."""


@contextmanager
def stopping_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Temporarily patch the method so that call number `call` raises InjectedFailure instead of running it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) == call:
            raise InjectedFailure(f"stopped before {method}")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, fail_or_delegate)
        yield
