"""Fault injection helpers for simulating a crash partway through a job."""

from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedCrash(Exception):
    """A failure injected by a test."""


@contextmanager
def crashing(owner, name, on_call=1):
    """Patch a function or method to raise on call number `on_call`, and assert that the block fails with that error."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == on_call:
            raise SimulatedCrash("made-up crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(owner, name, crash_on_nth_call)
        yield
